"""Access audit, link analysis and pair counting against hand-checked or brute-force answers.

All names and rows here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.cooccurrence import pair_counts
from reelhouse.operators.graph import connected_components
from reelhouse.plans import access, graphs

GRANT_SCHEMA = ("grantee string, privilege string, object_type string, object_schema string, object_name string, "
                "grantor string, with_grant_option boolean")


def _grants(spark, rows):
    full = [(g, p, t, s, o, "postgres", False) for g, p, t, s, o in rows]
    return spark.createDataFrame(full, GRANT_SCHEMA)


def _depot_grants(spark):
    """A parcel depot: three roles, one inside another, and two people."""
    owned = [("root", "OWNER", "function", "depot", f) for f in ("count_bins", "find_bin", "move_bin")]
    owned += [("root", "OWNER", "procedure", "depot", "close_day")]
    owned += [("root", "OWNER", "table", "depot", t) for t in ("bins", "moves")]
    return _grants(spark, owned + [
        ("packer", "EXECUTE", "function", "depot", "count_bins"),
        ("Foreman", "MEMBER", "role", None, "PACKER"),
        ("foreman", "EXECUTE", "procedure", "depot", "close_day"),
        ("foreman", "EXECUTE", "function", "depot", "move_bin"),
        ("checker", "ALL", "table", "depot", "*"),
        ("checker", "ALL", "function", "depot", "*"),
        ("nora", "MEMBER", "role", None, " packer"),
        ("nora", "MEMBER", "role", None, "checker"),
        ("sam", "MEMBER", "role", None, "foreman"),
        ("sam", "MEMBER", "role", None, "foreman"),
        ("visitor", "EXECUTE", "function", "depot", "find_bin"),
    ])


def test_effective_roles_and_execute_rights(spark):
    g = _depot_grants(spark)
    roles = {(r["principal"], r["role"]) for r in access.effective_roles(g).collect()}
    assert roles == {("foreman", "packer"), ("nora", "packer"), ("nora", "checker"), ("sam", "foreman"), ("sam", "packer")}
    per = {}
    for r in access.effective_privileges(g).where(F.col("privilege") == "EXECUTE").collect():
        per.setdefault(r["principal"], set()).add(r["object_name"])
    functions, foreman = {"count_bins", "find_bin", "move_bin"}, {"count_bins", "move_bin", "close_day"}
    assert per == {"packer": {"count_bins"}, "foreman": foreman, "checker": functions, "nora": functions, "sam": foreman,
                   "visitor": {"find_bin"}}
    tables = access.effective_privileges(g).where((F.col("principal") == "checker") & (F.col("object_type") == "table"))
    assert tables.count() == 2 * 7


def test_all_functions_excludes_procedures(spark):
    g = _grants(spark, [("postgres", "OWNER", "function", "public", "f1"),
                        ("postgres", "OWNER", "procedure", "public", "p1"),
                        ("u", "ALL", "function", "public", "*")])
    got = {(r["privilege"], r["object_name"]) for r in access.effective_privileges(g).collect()}
    assert got == {("EXECUTE", "f1")}


def test_membership_cycles_end(spark):
    g = _grants(spark, [("a", "MEMBER", "role", None, "b"), ("b", "MEMBER", "role", None, "a"),
                        ("c", "MEMBER", "role", None, "a")])
    roles = {(r["principal"], r["role"]) for r in access.effective_roles(g).collect()}
    assert roles == {("a", "b"), ("b", "a"), ("c", "a"), ("c", "b")}
    cycles = {(r["role"], r["cycle_length"]) for r in access.role_membership_cycles(g).collect()}
    assert cycles == {("a", 2), ("b", 2)}


def test_audit_and_stale_logins(spark):
    g = _depot_grants(spark)
    calls = spark.createDataFrame(
        [(1, "NORA ", "count_bins"), (2, "nora", "close_day"), (3, "ghost", "find_bin"), (3, "ghost", "find_bin")],
        "call_id long, db_user string, routine string").withColumn("called_at", F.lit(None).cast("timestamp_ntz"))
    got = {r["call_id"]: r["allowed"] for r in access.audit_calls(calls, g).collect()}
    assert got == {1: True, 2: False, 3: False}
    staff = spark.createDataFrame([("Nora", 1), ("sam", 0)], "username string, active int")
    stale = {(r["login"], r["reason"]) for r in access.stale_logins(g, staff).collect()}
    assert stale == {("sam", "inactive_staff"), ("visitor", "no_staff")}


def _components_brute(edges, vertices):
    label = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(label[a], label[b])
            if label[a] != m or label[b] != m:
                label[a] = label[b] = m
                changed = True
    return label


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    vertices = list(range(1, 300))
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    want = _components_brute(edges, vertices)
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges, "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == want


def test_actor_graph_components_and_degrees(spark):
    credits = spark.createDataFrame(
        [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (5, 13), (6, 14), (6, 14)],
        "actor_id long, film_id long")
    comps = {r["actor_id"]: (r["component_id"], r["component_size"])
             for r in graphs.actor_collaboration_components(credits).collect()}
    assert comps == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}
    degrees = {r["actor_id"]: r["degree"] for r in graphs.actor_separation_degrees(credits, 1).collect()}
    assert degrees == {1: 0, 2: 1, 3: 2, 4: 3}
    assert graphs.actor_separation_degrees(credits, 99).count() == 0
    assert {r["actor_id"]: r["degree"] for r in graphs.actor_separation_degrees(credits, 5).collect()} == {5: 0}


def test_pair_counts_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(9)
    rows = {(0, f) for f in range(60)}  # one group holding every item
    rows |= {(g, rng.randrange(60)) for g in range(1, 200) for _ in range(4)}
    want = {}
    by_group = {}
    for g, f in rows:
        by_group.setdefault(g, set()).add(f)
    for items in by_group.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    df = spark.createDataFrame(sorted(rows), "g long, item long")
    got = {(r["item_a"], r["item_b"]): r["n"]
           for r in pair_counts(df, "g", "item", groups_per_block=16, items_per_tile=16).collect()}
    assert got == want
    at_least_3 = {k: v for k, v in want.items() if v >= 3}
    got3 = {(r["item_a"], r["item_b"]): r["n"] for r in pair_counts(df, "g", "item", min_count=3).collect()}
    assert got3 == at_least_3


@pytest.mark.parametrize("min_count", [1, 2, 5])
def test_pairs_of_many_items_are_listed_without_the_largest_groups(spark, min_count):
    # Made-up memberships: three groups hold most of 120 items, the others a few.
    rng = random.Random(4)
    held = [set(rng.sample(range(120), 100 if g < 3 else 6)) for g in range(300)]
    want = Counter(pair for items in held for pair in itertools.combinations(sorted(items), 2))
    df = spark.createDataFrame([(g, i) for g, items in enumerate(held) for i in items], "g long, item long")
    pairs = pair_counts(df, "g", "item", min_count=min_count, items_per_tile=50)
    assert {(r["item_a"], r["item_b"]): r["n"] for r in pairs.collect()} == {k: n for k, n in want.items() if n >= min_count}
    # The items aren't dealt out to every tile of other items.
    assert "FlatMapGroupsInPandas" not in pairs._jdf.queryExecution().toString()
