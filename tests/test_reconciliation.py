"""Reconciliation and erasure against hand-worked answers and a one-by-one matching. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import STAMP, T0, base_shop, frame, money, sources
from reelhouse.plans import reconciliation, reports, upkeep


def _rental(key: int, start: dt.datetime, end: dt.datetime | None, customer: int | None = 1, captured: dt.datetime = STAMP,
            copy: int = 11) -> dict:
    return {"rental_id": key, "rental_date": start, "inventory_id": copy, "customer_id": customer, "return_date": end,
            "staff_id": 1, "last_update": captured}


def _payment(key: int, rental: int | None, amount: str, at: dt.datetime, customer: int = 1) -> dict:
    return {"payment_id": key, "customer_id": customer, "staff_id": 1, "rental_id": rental, "amount": money(amount), "payment_date": at}


def _hour(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


@pytest.mark.parametrize("seed", [1, 2])
def test_stray_payments_take_the_latest_free_rental(spark, seed):
    rng = random.Random(seed)
    rentals = [_rental(k, _hour(end - 1), _hour(end), rng.choice([1, 1, 1, 2, None]), copy=rng.choice([11, 12]))
               for k, end in enumerate(rng.choices(range(1, 60), k=120))]
    payments = [_payment(k, rng.choice([None, None, None, 999, k]), rng.choice(["2.99", "0.99", "0.99", "5.00", "-1.00"]),
                         _hour(rng.randrange(60)), rng.choice([1, 1, 2])) for k in range(100)]
    src = sources(spark, **base_shop(), rental=rentals, payment=payments + payments[:20])
    named = {p["rental_id"] for p in payments}
    free = {r["rental_id"]: r for r in rentals if r["rental_id"] not in named}
    expected = {}
    for p in sorted(payments, key=lambda p: (p["payment_date"], p["payment_id"])):
        if p["amount"] > 0 and p["rental_id"] in (None, 999):
            fits = [(r["return_date"], k) for k, r in free.items() if r["customer_id"] == p["customer_id"]
                    and {11: money("2.99"), 12: money("0.99")}[r["inventory_id"]] == p["amount"] and r["return_date"] <= p["payment_date"]]
            expected[p["payment_id"]] = max(fits)[1] if fits else None
            free.pop(expected[p["payment_id"]], None)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # one customer's events lie in several slices
    try:
        matches = reconciliation.match_stray_payments(src).cache()
        assert {r.payment_id: r.matched_rental_id for r in matches.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert matches.count() == len(expected) and len({k for k in expected.values() if k is not None}) > 10
    written = reconciliation.assign_rentals(src.payment, matches)
    assert written.count() == src.payment.count()
    again = reconciliation.match_stray_payments(src.override(payment=frame(spark, "payment", [r.asDict() for r in written.collect()])))
    assert again.where("matched_rental_id is not null").count() == 0


def test_reports_change_with_late_returns_payments_and_refunds(spark):
    day = lambda month, n=5: dt.datetime(2024, month, n)
    src = sources(spark, **base_shop(), rental=[
        _rental(1, day(1), None, captured=day(1)), _rental(1, day(1), day(1, 9), captured=day(3)),  # known as returned from April on
        _rental(2, day(1), day(1, 8), captured=day(1, 8)),
        _rental(3, day(1), day(1, 8), captured=day(2, 1)), _rental(3, day(1), day(2, 8), captured=day(2, 9)),  # replaced before any report
    ], payment=[_payment(1, 1, "2.00", day(1)), _payment(2, 2, "3.00", day(2, 1)), _payment(2, 2, "3.00", day(2, 1)),
                _payment(3, 2, "-3.00", day(5)), _payment(4, 3, "1.00", day(1))])
    got = sorted(map(tuple, reconciliation.sales_restatements(src).collect()))
    assert got == [
        (2024, 1, dt.date(2024, 3, 1), money("3.00"), money("3.00")), (2024, 1, dt.date(2024, 4, 1), money("5.00"), money("2.00")),
        (2024, 1, dt.date(2024, 6, 1), money("2.00"), money("-3.00")), (2024, 2, dt.date(2024, 3, 1), money("1.00"), money("1.00"))]


def test_unreported_payments_and_sales_add_up_to_all_payments(spark):
    shop = base_shop()
    shop["inventory"] = shop["inventory"] + [{"inventory_id": 13, "film_id": 99, "store_id": 1, "last_update": STAMP}]
    shop["staff"] = shop["staff"] + [shop["staff"][0] | {"staff_id": 3, "store_id": 9}]
    good = _rental(1, T0, _hour(5))
    src = sources(spark, **shop, rental=[
        good, good | {"rental_id": 2, "inventory_id": 77}, good | {"rental_id": 3, "inventory_id": 13},
        good | {"rental_id": 4, "staff_id": None}, good | {"rental_id": 5, "staff_id": 3}, good | {"rental_id": 6, "return_date": None}],
        payment=[_payment(k, k, f"{k}.00", STAMP) for k in range(1, 8)] + [_payment(8, None, "-8.00", STAMP)] * 2)
    rows = reconciliation.unreported_payments(src)
    assert {r.payment_id: r.reason for r in rows.collect()} == {
        2: "no_copy", 3: "no_film", 4: "no_staff", 5: "no_store", 6: "open_rental", 7: "no_rental", 8: "no_rental"}
    sales = reports.sales_by_date_from_sources(src).agg(F.sum("revenue")).first()[0]
    assert rows.agg(F.sum("amount")).first()[0] + sales == money("20.00")


def test_erasing_customers_spares_shared_addresses_and_is_done_once(spark):
    shop = base_shop()
    person = shop["patron"][0] | {"email": "a@x.org"}
    shop["address"] = shop["address"] + [shop["address"][0] | {"address_id": k} for k in (3, 4, 5)]
    shop["patron"] = [person | {"customer_id": k, "address_id": a, "create_date": dt.date(year, 1, 1)} for k, a, year in
                      ((1, 1, 2020), (2, 3, 2020), (3, 3, 2021), (4, 4, 2020), (5, 4, 2024), (6, 5, 2020), (7, None, 2020), (8, 88, 2020))]
    old = dt.datetime(2022, 5, 1)
    src = sources(spark, **shop, rental=[_rental(1, old, old, 2), _rental(2, old, None, 6), _rental(3, old, old, None)])
    cutoff = dt.datetime(2024, 1, 1)
    erased = upkeep.customers_to_erase(src, cutoff)
    deleted = upkeep.addresses_to_delete(src, erased)
    assert [r.address_id for r in deleted.collect()] == [3]
    assert {r.customer_id: (r.last_rental, r.address_deleted) for r in upkeep.erasure_report(erased, deleted).collect()} == {
        1: (None, False), 2: (old, True), 3: (None, True), 4: (None, False), 7: (None, False), 8: (None, False)}
    patron = upkeep.without_contacts(src.patron, erased)
    assert patron.schema.names == src.patron.schema.names
    assert {r.customer_id for r in patron.collect() if (r.first_name, r.last_name, r.email, r.address_id) == ("", "", None, None)} == {
        1, 2, 3, 4, 7, 8}
    later = src.override(patron=patron, address=src.address.join(deleted, "address_id", "left_anti"))
    again = upkeep.customers_to_erase(later, cutoff)
    assert upkeep.addresses_to_delete(later, again).count() == 0
    assert sorted(map(str, upkeep.without_contacts(patron, again).collect())) == sorted(map(str, patron.collect()))
