"""Rental desk routines applied in bulk: fees, returns, rentals, sign-ups and title search.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from builders import T0, base_shop, money, sources
from reelhouse.operators.current import current_rentals
from reelhouse.plans import operations as ops


def _rental(rid, inv, start, end=None, cust=1, staff=1, version=None):
    return {"rental_id": rid, "rental_date": start, "inventory_id": inv, "customer_id": cust,
            "return_date": end, "staff_id": staff, "last_update": version or start}


def _return_call(cid, rid, at, user="ann"):
    return {"call_id": cid, "called_at": at, "db_user": user, "routine": "register_return", "rental_id": rid}


def test_fee_boundaries(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0)]
    day = dt.timedelta(days=1)
    shop["routine_calls"] = [
        _return_call(1, 1, T0 + 3 * day),
        _return_call(2, 1, T0 + 4 * day - dt.timedelta(seconds=1)),
        _return_call(3, 1, T0 + 4 * day),
        _return_call(4, 1, T0 + 10 * day + dt.timedelta(hours=2)),
        _return_call(5, 1, T0 - day),
    ]
    got = {r["call_id"]: (r["rental_days"], r["days_late"], r["fee"])
           for r in ops.late_fees(sources(spark, **shop)).collect()}
    assert got[1] == (3, 0, Decimal("0.00"))
    assert got[2] == (3, 0, Decimal("0.00"))
    assert got[3] == (4, 1, Decimal("2.99"))
    assert got[4] == (10, 7, Decimal("20.93"))
    assert got[5] == (-1, 0, Decimal("0.00"))


def test_return_statuses_overflow_repeat_and_unknown(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0), _rental(2, 11, T0)]
    day = dt.timedelta(days=1)
    shop["routine_calls"] = [
        _return_call(1, 2, T0 + 338 * day),   # back after 338 days: overflows, rental stays open
        _return_call(2, 1, T0 + 337 * day),   # back after 337 days: 334 days late, 998.66
        _return_call(3, 1, T0 + 338 * day),   # already returned by call 2
        _return_call(4, 2, T0 + 5 * day),     # the overflowed rental can still be returned
        _return_call(5, 99, T0),              # unknown rental
        _return_call(6, None, T0),            # no rental id
    ]
    got = {r["call_id"]: (r["status"], r["fee"]) for r in ops.return_outcomes(sources(spark, **shop)).collect()}
    assert got[1] == ("fee_overflow", Decimal("1001.65"))
    assert got[2] == ("ok", Decimal("998.66"))
    assert got[3] == ("already_returned", None)
    assert got[4] == ("ok", Decimal("5.98"))
    assert got[5] == ("not_found", None)
    assert got[6] == ("not_found", None)


def _one_by_one(rentals, rates, calls):
    """Apply return calls sequentially in call_id order (plain Python)."""
    state = {r["rental_id"]: r["return_date"] for r in rentals}
    starts = {r["rental_id"]: r["rental_date"] for r in rentals}
    out = {}
    for c in sorted(calls, key=lambda c: c["call_id"]):
        rid = c["rental_id"]
        if rid not in state:
            out[c["call_id"]] = "not_found"
            continue
        if state[rid] is not None:
            out[c["call_id"]] = "already_returned"
            continue
        due = starts[rid] + dt.timedelta(days=3)
        late = (c["called_at"] - due).days if c["called_at"] > due else 0
        fee = late * rates[rid]
        if fee > Decimal("999.99"):
            out[c["call_id"]] = "fee_overflow"
            continue
        state[rid] = c["called_at"]
        out[c["call_id"]] = "ok"
    return out


def test_batch_of_returns_equals_one_by_one(spark):
    rng = random.Random(5)
    shop = base_shop()
    rentals = [_rental(i, 11 if i % 2 else 12, T0 + dt.timedelta(hours=i),
                       end=(T0 + dt.timedelta(days=2) if i % 5 == 0 else None)) for i in range(1, 30)]
    calls = []
    for cid in rng.sample(range(1, 400), 120):
        rid = rng.choice(list(range(1, 33)))
        calls.append(_return_call(cid, rid, T0 + dt.timedelta(hours=rng.randint(-10, 24 * 1100))))
    shop["rental"] = rentals
    shop["routine_calls"] = calls
    rates = {r["rental_id"]: (money("2.99") if r["inventory_id"] == 11 else money("0.99")) for r in rentals}
    expected = _one_by_one(rentals, rates, calls)
    got = {r["call_id"]: r["status"] for r in ops.return_outcomes(sources(spark, **shop)).collect()}
    assert got == expected


def test_accepted_returns_update_rental_and_copy(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0), _rental(2, 11, T0)]
    shop["routine_calls"] = [_return_call(1, 1, T0 + dt.timedelta(days=1)),
                             _return_call(2, 2, T0 + dt.timedelta(days=2))]
    src = sources(spark, **shop)
    outcomes = ops.return_outcomes(src)
    rentals, inventory = ops.apply_returns(src.rental, src.inventory, outcomes)
    back = {r["rental_id"]: r["return_date"] for r in rentals.collect()}
    assert back == {1: T0 + dt.timedelta(days=1), 2: T0 + dt.timedelta(days=2)}
    copy = {r["inventory_id"]: r["last_update"] for r in inventory.collect()}
    assert copy[11] == T0 + dt.timedelta(days=2)


def test_returns_write_only_changed_rows_that_stay_newest(spark):
    shop = base_shop()
    seen = T0 + dt.timedelta(days=9)
    shop["rental"] = [_rental(1, 11, T0), _rental(1, 11, T0, version=seen), _rental(2, 12, T0)]
    shop["routine_calls"] = [_return_call(1, 1, T0 + dt.timedelta(days=1)), _return_call(2, 99, T0)]
    src = sources(spark, **shop)
    rentals, inventory = ops.apply_returns(src.rental, src.inventory, ops.return_outcomes(src))
    assert [(r["rental_id"], r["return_date"]) for r in rentals.collect()] == [(1, T0 + dt.timedelta(days=1))]
    assert [r["inventory_id"] for r in inventory.collect()] == [11]
    merged = current_rentals(src.rental.unionByName(rentals).unionByName(src.rental))
    assert {r["rental_id"]: r["return_date"] for r in merged.collect()} == {1: T0 + dt.timedelta(days=1), 2: None}


def test_late_fees_are_always_booked_to_a_staff_member(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0, staff=None), _rental(2, 11, T0, staff=77), _rental(3, 11, T0, staff=1)]
    shop["routine_calls"] = [_return_call(i, i, T0 + dt.timedelta(days=5), user="nobody") for i in (1, 2, 3)]
    src = sources(spark, **shop)
    new = ops.late_fee_payments(src, ops.return_outcomes(src)).collect()
    assert {r["rental_id"]: r["staff_id"] for r in new} == {1: 2, 2: 2, 3: 1}


def test_late_fee_payments_only_for_positive_fees(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0), _rental(2, 11, T0)]
    shop["payment"] = [{"payment_id": 50, "customer_id": 1, "staff_id": 1, "rental_id": 1,
                        "amount": money("2.99"), "payment_date": T0}]
    shop["routine_calls"] = [_return_call(1, 1, T0 + dt.timedelta(days=1)),
                             _return_call(2, 2, T0 + dt.timedelta(days=5))]
    src = sources(spark, **shop)
    new = ops.late_fee_payments(src, ops.return_outcomes(src)).collect()
    assert [(r["payment_id"], r["rental_id"], r["amount"], r["staff_id"]) for r in new] == [
        (51, 2, Decimal("5.98"), 1)]


def test_register_rentals_validates_and_numbers(spark):
    shop = base_shop()
    shop["rental"] = [_rental(40, 11, T0)]
    shop["routine_calls"] = [
        {"call_id": 9, "called_at": T0, "db_user": "ann", "routine": "register_rental", "rental_date": T0,
         "inventory_id": 11, "customer_id": 1, "staff_id": 1},
        {"call_id": 3, "called_at": T0, "db_user": "ann", "routine": "register_rental", "rental_date": T0,
         "inventory_id": 11, "customer_id": 1, "staff_id": 1},
        {"call_id": 5, "called_at": T0, "db_user": "ann", "routine": "register_rental", "rental_date": T0,
         "inventory_id": 999, "customer_id": 1, "staff_id": 1},
    ]
    got = {r["call_id"]: (r["status"], r["rental_id"]) for r in ops.register_rentals(sources(spark, **shop)).collect()}
    assert got == {3: ("ok", 41), 5: ("invalid", None), 9: ("ok", 42)}


def _signup(cid, city, country):
    return {"call_id": cid, "called_at": T0, "db_user": "ann", "routine": "insert_customer", "store_id": 1,
            "first_name": "New", "last_name": f"Person{cid}", "city_name": city, "country_name": country}


def test_onboarding_creates_city_and_country_once(spark):
    shop = base_shop()
    shop["routine_calls"] = [
        _signup(1, "Ogdenville", "Atlantis"),
        _signup(2, "Ogdenville", "Atlantis"),
        _signup(3, "Springfield", "Lemuria"),   # known city, new country
        _signup(4, None, "Atlantis"),
    ]
    outcomes, addresses, patrons, _ = ops.onboard_customers(sources(spark, **shop))
    got = {r["call_id"]: (r["status"], r["country_id"], r["city_id"], r["address_id"], r["customer_id"])
           for r in outcomes.collect()}
    assert got[1] == ("ok", 101, 12, 3, 2)
    assert got[2] == ("ok", 101, 12, 4, 3)
    assert got[3] == ("ok", 102, 10, 5, 4)
    assert got[4] == ("rejected", None, None, None, None)
    addr = {r["address_id"]: (r["city_id"], r["country_id"]) for r in addresses.collect()}
    assert addr[5] == (10, 100)  # the known city keeps its own country
    assert {r["active"] for r in patrons.collect()} == {1}


def test_countries_created_with_known_cities_keep_their_ids(spark):
    shop = base_shop()
    calls = [_signup(1, "Springfield", "Lemuria"), _signup(2, "Ogdenville", "Atlantis")]
    whole = {r["call_id"]: r["country_id"] for r in ops.onboard_customers(sources(spark, **shop | {"routine_calls": calls}))[0].collect()}
    _, _, _, countries = ops.onboard_customers(sources(spark, **shop | {"routine_calls": calls[:1]}))
    assert [tuple(r) for r in countries.collect()] == [(whole[1], "Lemuria")]
    later = ops.onboard_customers(sources(spark, **shop | {"routine_calls": calls[1:]}), countries)[0].first()
    assert later["country_id"] == whole[2]


def _like_reference(title: str, term: str | None) -> bool:
    """Brute force: translate the term to a regular expression by hand."""
    if term is None:
        return False
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 == len(term):
                return False
            out.append(re.escape(term[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch(".*" + "".join(out) + ".*", title.lower(), flags=re.S) is not None


def test_title_search_semantics_against_brute_force(spark):
    titles = ["ACTION HERO", "100% PURE", "A_B TEST", "BACK\\SLASH", "ÉCOLE", "  PADDED  ", "PLAIN"]
    terms = ["action", "A_tion", "", None, "%", "0\\%", "a\\_b", "\\", "k\\\\s", "\\q", "é", " padded", "%lain",
             "_", "x\\"]
    film = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "film_id long, title string")
    for term in terms:
        got = sorted(r["film_id"] for r in film.where(ops.title_matches(F.col("title"), F.lit(term).cast("string")))
                     .collect())
        want = sorted(i for i, t in enumerate(titles) if _like_reference(t.lower(), term.lower() if term else term))
        assert got == want, term


def test_search_term_case_never_matters(spark):
    src = sources(spark, **base_shop())
    lower = {r["film_id"] for r in ops.search_films(src.film, "action").collect()}
    upper = {r["film_id"] for r in ops.search_films(src.film, "ACTION").collect()}
    assert lower == upper == {2}
    assert ops.search_films(src.film, None).count() == 0
    assert ops.search_films(src.film, "").count() == 2


def test_find_customers_and_rental(spark):
    shop = base_shop()
    shop["rental"] = [_rental(1, 11, T0), _rental(1, 11, T0, end=T0 + dt.timedelta(days=1),
                                                   version=T0 + dt.timedelta(days=1))]
    src = sources(spark, **shop)
    assert ops.find_customers(src.patron, "Walk").count() == 1
    assert ops.find_customers(src.patron, "walk").count() == 0
    assert ops.find_customers(src.patron, None).count() == 0
    row = ops.find_rental(src.rental, 1).collect()
    assert len(row) == 1 and row[0]["return_date"] == T0 + dt.timedelta(days=1)
    assert ops.find_rental(src.rental, None).count() == 0


def test_title_search_random_terms_against_brute_force(spark):
    rng = random.Random(17)
    alphabet = ["a", "B", "é", "É", " ", "%", "_", "\\", "x"]

    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, n)))

    pairs = [(i, word(8), word(4)) for i in range(3000)]
    df = spark.createDataFrame(pairs, "i long, title string, term string")
    got = {r["i"] for r in df.where(ops.title_matches(F.col("title"), F.col("term"))).collect()}
    want = {i for i, title, term in pairs if _like_reference(title.lower(), term.lower())}
    assert got == want


def _onboard_one_by_one(addresses, calls, top_customer):
    """Apply sign-ups sequentially (plain Python): get or create country, then city, then number."""
    countries, cities = {}, {}
    for a in sorted(addresses, key=lambda a: a["address_id"]):
        countries[a["country"]] = min(countries.get(a["country"], a["country_id"]), a["country_id"])
        cities[a["city"]] = min(cities.get(a["city"], a["city_id"]), a["city_id"])
    next_country = max(a["country_id"] for a in addresses) + 1
    next_city = max(a["city_id"] for a in addresses) + 1
    next_address = max(a["address_id"] for a in addresses) + 1
    next_customer = top_customer + 1
    out = {}
    for c in sorted(calls, key=lambda c: c["call_id"]):
        if c["city_name"] is None or c["country_name"] is None:
            out[c["call_id"]] = ("rejected", None, None, None, None)
            continue
        if c["country_name"] not in countries:
            countries[c["country_name"]] = next_country
            next_country += 1
        if c["city_name"] not in cities:
            cities[c["city_name"]] = next_city
            next_city += 1
        out[c["call_id"]] = ("ok", countries[c["country_name"]], cities[c["city_name"]], next_address, next_customer)
        next_address += 1
        next_customer += 1
    return out


def test_onboarding_batch_equals_one_by_one(spark):
    rng = random.Random(23)
    shop = base_shop()
    city_pool = ["Springfield", "Shelbyville", "springfield", "Ogdenville", "North Haverbrook", None]
    country_pool = ["Freedonia", "Atlantis", "Lemuria", "freedonia ", None]
    shop["routine_calls"] = [
        _signup(cid, rng.choice(city_pool), rng.choice(country_pool)) for cid in rng.sample(range(1, 500), 80)]
    expected = _onboard_one_by_one(shop["address"], shop["routine_calls"], 1)
    outcomes, _, _, _ = ops.onboard_customers(sources(spark, **shop))
    got = {r["call_id"]: (r["status"], r["country_id"], r["city_id"], r["address_id"], r["customer_id"])
           for r in outcomes.collect()}
    assert got == expected


def test_no_term_yields_all_its_titles_times_all_its_calls_at_once(spark):
    # Made-up searches: 40 calls of one common term meet 100 titles.
    calls = [{"call_id": n, "called_at": T0, "db_user": "desk", "routine": "search_movie", "search_term": "a"} for n in range(40)]
    films = [{"film_id": n, "title": f"ALPHA {n}", "last_update": T0} for n in range(100)]
    found = ops.search_calls_results(sources(spark, routine_calls=calls, film=films))
    assert sorted(map(tuple, found.collect())) == [(c, f) for c in range(40) for f in range(100)]
    assert "RepartitionByExpression [search_term" in found._jdf.queryExecution().optimizedPlan().toString()
