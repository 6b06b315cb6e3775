"""Centroid clusters, near-duplicate vectors and importance resampling against brute force.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import centroids, resampling, vectors

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, n_links int"


def _table(spark, rows):
    """Vectors with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, v, 1, "mine", -1) for i, v in rows], VECTORS)


def _odd_vectors(rng):
    base = rng.normal(size=(300, 64)).astype(np.float32) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(1000 + i, base[i % 3].tolist()) for i in range(12)]  # repeated vectors
    broken = base[0].tolist()
    rows += [(2000, None), (2001, []), (2002, broken[:63]), (2003, [*broken[:63], None]),
             (2004, [*broken[:63], float("nan")]), (2005, [*broken[:63], float("inf")]), (2006, [0.0] * 64),
             (2007, [1e30] * 64)]
    return rows


def _cluster(rows, k, rounds):
    """Lloyd's rounds over whole numbers, comparing every vector with every centroid."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and abs(x) < 2**20 for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]

    def place():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
                for i, v in kept.items()}

    for _ in range(rounds):
        placed = place()
        for n in range(len(centres)):
            mine = [kept[i] for i, (_, c) in placed.items() if c == n]
            if mine:
                centres[n] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return place(), centres


@pytest.mark.parametrize("k, rounds", [(40, 5), (7, 2), (400, 1)])
def test_clusters_match_comparing_every_centroid(spark, k, rounds):
    rows = _odd_vectors(np.random.default_rng(3))
    placed, centres = _cluster(rows, k, rounds)
    got = centroids.cluster_vectors(_table(spark, rows), k, rounds).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in got} == placed
    assert len(got) == len(placed)
    total = Counter()
    for distance, cluster in placed.values():
        total[cluster] += distance
    for r in got:
        assert r["cluster_inertia"] == total[r["cluster"]]
        assert r["inertia"] == sum(total.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_orchard_search_breaks_ties_by_number():
    rng = np.random.default_rng(0)
    points, centres = rng.integers(-2, 3, (500, 3)), rng.integers(-2, 3, (30, 3))  # many ties, equal centroids
    found, distance = centroids.nearest(points, centres)
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all()
    assert (distance == every.min(axis=1)).all()


def test_no_vectors_no_clusters(spark):
    assert centroids.cluster_vectors(_table(spark, [])).collect() == []
    assert centroids.cluster_vectors(_table(spark, [(1, None), (2, [0.5])])).collect() == []


def _links(rows, similar):
    """Linked ids of every vector by comparing all pairs, and its component's smallest id."""
    usable = [(n, np.array(v, dtype=np.float64)) for n, (_, v) in enumerate(rows)
              if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    near = {n: set() for n in range(len(rows))}
    for n, a in usable:
        for m, b in usable:
            if n < m and len(a) == len(b) and a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= similar:
                near[n].add(m)
                near[m].add(n)
    first = {}
    for n in near:
        seen, todo = {n}, [n]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        first[n] = min(rows[m][0] for m in seen)
    return sorted((rows[n][0], len(near[n]), first[n], rows[n][0] == first[n]) for n in near)


def _near(rng, centre, n, spread):
    noise = rng.normal(size=(n, len(centre)))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    return (centre / np.linalg.norm(centre) + spread * noise).astype(np.float32)


def test_links_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    groups = [_near(rng, rng.normal(size=64), n, spread) for n, spread in
              ((2, 0.1), (3, 0.3), (150, 0.05), (90, 0.2), (60, 0.33), (40, 0.28))]
    rows = [*_odd_vectors(rng), *[(3000 + i, v.tolist()) for i, v in enumerate(np.concatenate(groups))]]
    rows += [(2100, [-x for x in rows[0][1]]), (2101, [3 * x for x in rows[0][1]]), (0, rows[5][1])]
    want = _links(rows, 0.9)
    got = sorted(tuple(r) for r in vectors.near_duplicates(_table(spark, rows)).collect())
    assert [r[0] for r in got] == [r[0] for r in want]
    expected = sum(r[1] for r in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want, strict=True))
    assert sum(r[1] for r in got) >= 0.97 * expected  # the hash tables may miss a few pairs right at the limit
    assert sum(g[2:] == w[2:] for g, w in zip(got, want, strict=True)) >= len(want) - 3


def test_overlapping_balls_are_compared_vector_by_vector(spark, monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    a = rng.normal(size=64)
    b = a + 0.42 * np.linalg.norm(a) * _near(rng, rng.normal(size=64), 1, 0)[0]
    rows = [(i, v.tolist()) for i, v in enumerate([*_near(rng, a, 50, 0.12), *_near(rng, b, 50, 0.12)])]
    want = _links(rows, 0.9)
    assert 0 < sum(r[1] for r in want) - 100 * 49 < 5000  # some vectors of the two groups are linked, not all
    assert sorted(tuple(r) for r in vectors.near_duplicates(_table(spark, rows)).collect()) == want


def test_nothing_to_link(spark):
    assert vectors.near_duplicates(_table(spark, [])).collect() == []
    got = vectors.near_duplicates(_table(spark, [(4, None), (2, [0.0, 0.0])])).collect()
    assert sorted(map(tuple, got)) == [(2, 0, 2, True), (4, 0, 4, True)]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def _sample(docs, target):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_features(text)[1])
    for text in target:
        t.update(_features(text)[1])
    rows, pool = {}, []
    for i, text in docs:
        n, found = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
                     for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [i, len(found), weight, score, None]
        if n >= 20:
            pool.append((-score, i))
    for rank, (_, i) in enumerate(sorted(pool)[:5 * len(pool) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows.values()))


def test_sample_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_STRETCH", 50)  # features must not break where long texts are cut
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "naïve", "Ünï", "x1", "42", "don't", "a_b", "日本", "Ä"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.choice([3, 19, 20, 40, 200]))))
            for i in range(400)]
    docs += [(500, None), (501, ""), (502, "...!"), (503, "word" * 100), (-7, " ".join(["beta x1"] * 3000))]
    target = ["alpha beta gamma", "beta 42 x1", None, ""]
    table = spark.createDataFrame([(*d, 1, "mine") for d in docs], "doc_id long, text string, rank int, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(tuple(r) for r in resampling.sample_like(table, wanted).collect())
    assert got == _sample(docs, target)


def test_ties_go_to_smaller_ids(spark):
    rows = [(i, 20, 1, 1, 5 if i % 2 else 7) for i in range(100)] + [(None, 20, 1, 1, None), (3, 1, 1, 1, 99)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long, score long")
    got = {(r["doc_id"], r["score"]): r["rank"] for r in resampling.draw(scored, percent=60).collect()}
    want = [*((i, 7) for i in range(0, 100, 2)), *((i, 5) for i in range(1, 20, 2))]
    assert {k: n for k, n in got.items() if n} == {k: n for n, k in enumerate(want, 1)}
    same = spark.createDataFrame([(1, 20, 1, 1, 5)] * 10, scored.schema)
    assert sorted(r["rank"] for r in resampling.draw(same, percent=50).collect() if r["rank"]) == [1, 2, 3, 4, 5]


def test_nothing_to_sample(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.sample_like(empty, empty).collect() == []
