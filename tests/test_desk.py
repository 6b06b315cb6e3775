"""Desk jobs that build on each other: one log in pieces, reruns and stopped runs. All calls are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import T0, base_shop, frame, money, sources
from reelhouse.operators.current import current_rentals
from reelhouse.plans import desk, layouts
from reelhouse.session import scratch_path
from reelhouse.sources import storage


def _day(n):
    return T0 + dt.timedelta(days=n)


def _sign_up(call, city="Springfield", country="Freedonia"):
    return {"call_id": call, "called_at": _day(call), "db_user": "ann", "routine": "insert_customer", "store_id": 1,
            "first_name": "New", "last_name": f"Person{call}", "city_name": city, "country_name": country}


def _rent(call, customer, copy=11, staff=1):
    return {"call_id": call, "called_at": _day(call), "db_user": "ann", "routine": "register_rental",
            "rental_date": _day(call), "inventory_id": copy, "customer_id": customer, "staff_id": staff}


def _return(call, rental, day=None):
    return {"call_id": call, "called_at": _day(call if day is None else day), "db_user": "bo",
            "routine": "register_return", "rental_id": rental}


def _shop(calls):
    shop = base_shop()
    shop["rental"] = [{"rental_id": 7, "rental_date": T0, "inventory_id": 12, "customer_id": 1, "staff_id": 1,
                       "last_update": T0}]
    shop["routine_calls"] = calls
    return shop


def _replay(spark, calls, root):
    return sorted(tuple(r) for r in desk.call_log_replay(desk.Desk(sources(spark, **_shop(calls)), root)).collect())


def _one_by_one(calls):
    """The log applied call by call to plain dictionaries."""
    cities, countries = {"Springfield": 10, "Shelbyville": 11}, {"Freedonia": 100}
    customers, rentals, rows = {1}, {7: [12, T0, None]}, []
    rate = {11: money("2.99"), 12: money("0.99")}
    for c in sorted({c["call_id"]: c for c in calls}.values(), key=lambda c: c["call_id"]):
        status, customer, rental, fee = "invalid", None, c.get("rental_id"), None
        if c["routine"] == "insert_customer":
            status = "rejected"
            if c["city_name"] is not None and c["country_name"] is not None:
                countries.setdefault(c["country_name"], max(countries.values()) + 1)
                cities.setdefault(c["city_name"], max(cities.values()) + 1)
                status, customer = "ok", max(customers) + 1
                customers.add(customer)
        elif c["routine"] == "register_rental":
            if c["customer_id"] in customers and c["inventory_id"] in rate and c["staff_id"] in (1, 2):
                status, rental = "ok", max(rentals) + 1
                rentals[rental] = [c["inventory_id"], c["rental_date"], None]
        elif rental not in rentals:
            status = "not_found"
        else:
            copy, since, back = rentals[rental]
            late = max((c["called_at"] - since - dt.timedelta(days=3)) // dt.timedelta(days=1), 0)
            status, fee = "already_returned", None
            if back is None:
                fee = late * rate[copy]
                status = "fee_overflow" if fee > money("999.99") else "ok"
                if status == "ok":
                    rentals[rental][2] = c["called_at"]
        rows.append((c["call_id"], c["routine"], status, customer, rental, fee))
    return rows, rentals


def _random_log(rng, n=120):
    calls = []
    for call in range(1, n + 1):
        kind = rng.random()
        if kind < 0.3:
            calls.append(_sign_up(call, rng.choice(["Springfield", "Ogdenville", "Brockway", None]),
                                  rng.choice(["Freedonia", "Atlantis", "Lemuria", None])))
        elif kind < 0.6:
            calls.append(_rent(call, rng.randint(1, 30), rng.choice([11, 12, 99]), rng.choice([1, 2, None])))
        else:
            calls.append(_return(call, rng.choice([None, *range(6, 20)]), rng.choice([None, None, 900])))
    return calls + calls[::9]  # repeated log rows


@pytest.mark.parametrize("seed", [2, 3])
def test_replay_equals_one_call_at_a_time_however_the_log_is_cut(spark, seed):
    rng = random.Random(seed)
    calls = _random_log(rng)
    want, rentals = _one_by_one(calls)
    assert {r[2] for r in want} >= {"ok", "rejected", "invalid", "not_found", "already_returned"}
    whole, pieces = scratch_path(spark, "whole"), scratch_path(spark, "pieces")
    assert _replay(spark, calls, whole) == want
    cut = rng.randint(30, 90)
    _replay(spark, [c for c in calls if c["call_id"] <= cut], pieces)
    assert _replay(spark, calls, pieces) == want  # the first piece is in this log again and must not count twice
    for root in (whole, pieces):
        now = desk.Desk(sources(spark, **_shop(calls)), root).tables()
        assert {r["rental_id"]: r["return_date"] for r in current_rentals(now.rental).collect()} == {
            k: v[2] for k, v in rentals.items()}
    tables = [storage.read_warehouse(spark, root, layouts.DESK) for root in (whole, pieces)]
    for name in ("country", "address", "patron", "rental"):
        assert sorted(map(repr, tables[0][name].collect())) == sorted(map(repr, tables[1][name].collect())), name


def test_calls_see_only_what_came_before(spark):
    calls = [_rent(1, 2), _sign_up(2), _return(3, 8), _rent(4, 2), _return(5, 8)]
    got = _replay(spark, calls, scratch_path(spark, "desk"))
    assert [(r[2], r[3], r[4]) for r in got] == [
        ("invalid", None, None), ("ok", 2, None), ("not_found", None, 8), ("ok", None, 8), ("ok", None, 8)]


def test_a_stopped_run_leaves_nothing_and_a_rerun_adds_nothing(spark):
    root = scratch_path(spark, "desk")
    rows = [{"rental_id": 8, "last_update": T0}]
    storage.stage_batch(spark, root, layouts.DESK, {"rental": frame(spark, "rental", rows)}, 1)  # stopped here
    calls = [_rent(1, 1), _return(2, 7)]
    first = _replay(spark, calls, root)
    assert first[0][4] == 8
    done = storage.committed_batches(spark, root)
    assert _replay(spark, calls, root) == first
    assert storage.committed_batches(spark, root) == done


def test_late_fees_are_booked_once_and_copies_keep_their_latest_return(spark):
    root = scratch_path(spark, "desk")
    shop = _shop([_rent(1, 1), _return(20, 7), _return(30, 8)])
    books = desk.Desk(sources(spark, **shop), root)
    assert books.charge_late_fees().count() == 1  # rental 8 isn't made by this job
    books.apply(desk.SIGN_UP, desk.RENT, desk.RETURN)
    late = [*shop["routine_calls"], _rent(31, 1, copy=12), _return(40, 8), _return(41, 9, day=19)]
    books = desk.Desk(sources(spark, **shop | {"routine_calls": late}), root)
    books.apply(desk.SIGN_UP, desk.RENT, desk.RETURN)
    assert sorted((r["payment_id"], r["rental_id"]) for r in books.charge_late_fees().collect()) == [(1, 7), (2, 8)]
    assert books.charge_late_fees().count() == 2
    copies = {r["inventory_id"]: r["last_update"] for r in books.tables().inventory.collect()}
    assert copies == {11: _day(40), 12: _day(20)}


def test_closing_a_month_counts_earlier_payments_once_the_rental_is_back(spark):
    shop = _shop([_rent(1, 1), _return(20, 7), _return(30, 8), _return(31, 99)])
    shop["payment"] = [{"payment_id": 5, "customer_id": 1, "staff_id": 1, "rental_id": 7, "amount": money("0.99"),
                        "payment_date": T0}]
    books, root = sources(spark, **shop), scratch_path(spark, "desk")
    for _ in range(2):  # closing again adds nothing
        got = {r["date"]: (r["n_sales"], r["revenue"], r["late_fees"])
               for r in desk.month_close(desk.Desk(books, root)).collect()}
        # Rental 7 is 17 days late at 0.99, rental 8 is 26 days late at 2.99.
        assert got == {_day(20).date(): (2, money("17.82"), money("16.83")),
                       _day(30).date(): (1, money("77.74"), money("77.74"))}
