"""Settlement, stock-outs and merges against hand-worked answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from builders import STAMP, T0, base_shop, money, sources
from reelhouse.operators.current import current_rentals
from reelhouse.plans import upkeep


def _day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def _rental(key: int, copy: int, start: float, end: float | None, customer: int = 1) -> dict:
    return {"rental_id": key, "rental_date": _day(start), "inventory_id": copy, "customer_id": customer,
            "return_date": None if end is None else _day(end), "staff_id": 1, "last_update": STAMP}


def test_settlement_adds_late_days_and_counts_payments_once(spark):
    payment = {"payment_id": 1, "customer_id": 9, "staff_id": 1, "rental_id": 1, "amount": money("2.99"), "payment_date": STAMP}
    refund = payment | {"payment_id": 2, "amount": money("-1.00")}
    src = sources(spark, **base_shop(), rental=[_rental(1, 11, 0, 5), _rental(2, 99, 0, 1), _rental(3, 11, 9, None), _rental(4, 11, 5, 4)],
                  payment=[payment, payment, refund])
    got = {r.rental_id: tuple(r)[2:] for r in upkeep.rental_settlement(src).collect()}
    assert got == {1: (2, money("8.97"), money("1.99"), money("6.98")), 2: (0, None, money("0.00"), None),
                   4: (0, money("2.99"), money("0.00"), money("2.99"))}


def test_stockouts_join_touching_loans_and_ignore_overlaps_of_one_copy(spark):
    shop = base_shop() | {"inventory": [{"inventory_id": i, "film_id": f, "store_id": 1, "last_update": STAMP}
                                        for i, f in ((1, 1), (2, 1), (3, 2))]}
    src = sources(spark, **shop, rental=[
        _rental(1, 1, 1, 5), _rental(2, 2, 3, 8), _rental(3, 1, 8, 9),  # both out on days 3 to 5
        _rental(4, 3, 1, 4), _rental(5, 3, 2, 3), _rental(6, 3, 4, 6), _rental(7, 3, 7, 7), _rental(8, 3, 9, None)])
    got = sorted((r.film_id, r.started_at, r.ended_at, r.copies) for r in upkeep.film_stockouts(src, _day(20)).collect())
    assert got == [(1, _day(3), _day(5), 2), (2, _day(1), _day(6), 1), (2, _day(9), _day(20), 1)]


def test_merging_customers_keeps_rows_and_is_done_once(spark):
    shop = base_shop()
    person = shop["patron"][0]
    shop["patron"] = [person | {"customer_id": i, "email": e} for i, e in
                      ((4, " Ann@X.org "), (2, "ann@x.org"), (3, None), (5, ""), (6, ""), (7, "ANN@x.org\t"))]
    src = sources(spark, **shop, rental=[_rental(1, 11, 0, 1, 4), _rental(2, 11, 2, 3, 2), _rental(3, 11, 4, 5, None)])
    merged = upkeep.merged_customers(src.patron)
    assert sorted(map(tuple, upkeep.merge_report(src, merged).collect())) == [(4, 2, 1, 0), (7, 2, 0, 0)]
    moved = upkeep.move_to_survivors(src.rental, merged)
    assert moved.columns == src.rental.columns
    assert sorted((r.rental_id, r.customer_id) for r in current_rentals(moved).collect()) == [(1, 2), (2, 2), (3, None)]
    assert upkeep.merged_customers(src.patron.join(merged, "customer_id", "left_anti")).count() == 0
