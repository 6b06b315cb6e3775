"""Near-duplicate vectors: sign hashing, exact cosines and connected components.

A vector's side of a random hyperplane gives one bit; some bits together are
its bucket in one hash table. Vectors at the limit share a bucket of some table
with the probability RECALL, closer ones more often. Bits and tables grow with the
logarithm of the number of vectors, so that buckets stay small.

Equal vectors are collapsed first. Large groups of near copies would still fill
buckets with quadratically many pairs, so each is summed up as a ball: vectors
within half the limit's angle of a common centre are all linked with each
other. Balls and single vectors are then compared by their centres. The angle
between two centres and the two radii prove that all their vectors are linked,
or none; only where they leave it open are vectors compared one by one, in
blocks. Compared cosines are exact, in double precision.

Defined results: vectors that are null, empty or zero, or hold null or
non-finite components, link with nothing, as do vectors of different lengths;
each of several rows with one id counts as a vector of its own; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.staging import staged
from reelhouse.llm.words import mix
from reelhouse.operators.graph import connected_components

SIMILAR = 0.9
RECALL = 0.99
SEED = 12
BLOCK = 1000
_PER_BUCKET = 4
_SMALL_RUN = 48
_SAFE = 1e-6  # radians left to rounding where angles are added up


def hash_shape(n: int, similar: float = SIMILAR) -> tuple[int, int]:
    """Bits a bucket and number of tables for n vectors."""
    bits = max(2, math.ceil(math.log2(max(n, 1) / _PER_BUCKET + 1)))
    shared = (1 - math.acos(similar) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - shared))


def _matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as rows, filled up with zeros, and their lengths; 0 for those without a direction.

    Rows are scaled by a power of two, which is exact, so that squares neither
    overflow nor vanish.
    """
    lists = lists.cast(pa.list_(pa.float64()))
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, dtype=np.int64)
    sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    values = lists.flatten().to_numpy(zero_copy_only=False)  # null components become NaN
    rows = np.zeros((len(lists), max(sizes.max(initial=0), 1)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    largest = np.abs(rows).max(axis=1, initial=0)
    usable = np.isfinite(rows).all(axis=1) & (largest > 0)
    rows[~usable], largest[~usable] = 0, 1
    return np.ldexp(rows, -np.frexp(largest)[1][:, None]) + 0.0, np.where(usable, sizes, 0)


def _directions(lists: pa.Array) -> np.ndarray:
    rows, _ = _matrix(lists)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _signer(bits: int, tables: int) -> Callable[[Column], Column]:
    @F.arrow_udf("struct<digest: binary, buckets: array<long>>")
    def sign(vectors: pa.Array) -> pa.Array:
        rows, sizes = _matrix(vectors)
        planes = np.random.default_rng(SEED).standard_normal((rows.shape[1], tables * bits))
        sides = (rows @ planes > 0).reshape(len(rows), tables, bits)
        codes = (sides * (1 << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
        salt = np.arange(tables, dtype=np.uint64) + (sizes[:, None].astype(np.uint64) << np.uint64(16))
        keys = mix(mix(salt) + codes).view(np.int64)
        digests = [hashlib.blake2b(row[:n].tobytes(), digest_size=16).digest() if n else None
                   for row, n in zip(rows, sizes.tolist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))], ["digest", "buckets"])

    return sign


@F.arrow_udf(T.DoubleType())
def _angle(a: pa.Array, b: pa.Array) -> pa.Array:
    """The angle between vectors, in radians."""
    return pa.array(np.arccos(np.clip(np.einsum("ij,ij->i", _directions(a), _directions(b)), -1, 1)))


def _by_run(key: list[str], work: Callable[[pa.Table, np.ndarray], pa.RecordBatch]
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``work`` with whole runs of rows that agree in ``key`` and the bounds of these runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*kept, batch]).combine_chunks()
            bounds = _bounds(table, key)
            if len(bounds) > 2:
                yield work(table.slice(0, bounds[-2]).combine_chunks(), bounds[:-1])
            kept = table.slice(bounds[-2]).to_batches() if len(bounds) > 1 else []
        if kept:
            table = pa.Table.from_batches(kept).combine_chunks()
            yield work(table, _bounds(table, key))

    return run


def _bounds(table: pa.Table, key: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(1, dtype=np.int64)
    new = np.zeros(table.num_rows - 1, dtype=bool)
    for name in key:
        values = table.column(name).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [table.num_rows]))


def _array(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _near_pairs(rows: np.ndarray, bounds: np.ndarray, block: np.ndarray, across: np.ndarray, least: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of one run whose cosine reaches what the less demanding of the two allows.

    ``across`` marks rows of runs made of two blocks, where only pairs between the blocks count.
    """
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    small = np.repeat(sizes <= _SMALL_RUN, sizes)
    found = []

    def keep(i: np.ndarray, j: np.ndarray, cosine: np.ndarray) -> None:
        near = (cosine >= np.minimum(least[i], least[j])) & (~across[i] | (block[i] != block[j]))
        found.append((i[near], j[near], cosine[near]))

    at = np.flatnonzero(small)
    for step in range(1, _SMALL_RUN):
        at = at[at + step < end[at]]
        if not len(at):
            break
        keep(at, at + step, np.einsum("ij,ij->i", rows[at], rows[at + step]))
    for k in np.flatnonzero(sizes > _SMALL_RUN):
        low, high = bounds[k], bounds[k + 1]
        cosines = rows[low:high] @ rows[low:high].T
        i, j = np.nonzero(np.triu(cosines >= least[low:high].min(), 1))
        keep(i + low, j + low, cosines[i, j])
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _compare_units(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Pairs of units in one bucket: ``sure`` if all their vectors are linked, else some may be."""
    radius = table.column("radius").to_numpy()
    units = table.column("unit")
    limit = math.acos(SIMILAR)
    widest = np.repeat(np.maximum.reduceat(radius, bounds[:-1]), np.diff(bounds))
    reach = np.where(widest > 0, np.cos(np.minimum(limit + radius + widest + _SAFE, math.pi)), SIMILAR)
    i, j, cosine = _near_pairs(
        _directions(_array(table, "centre")), bounds, table.column("block").to_numpy(),
        table.column("low").to_numpy() != table.column("high").to_numpy(), reach)
    single = radius[i] + radius[j] == 0
    angle, spread = np.arccos(np.clip(cosine, -1, 1)), radius[i] + radius[j]
    sure = np.where(single, cosine >= SIMILAR, angle + spread <= limit - _SAFE)
    maybe = ~sure & ~single & (angle - spread <= limit + _SAFE)
    got = sure | maybe
    return pa.record_batch({"a": units.take(i[got]).combine_chunks(), "b": units.take(j[got]).combine_chunks(),
                            "sure": sure[got]})


def _count_between(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """For runs of two blocks of vectors, how many vectors of the other block each one is linked with."""
    rows, side = _directions(_array(table, "centre")), table.column("side").to_numpy()
    copies, links = table.column("copies").to_numpy(), np.zeros(table.num_rows, dtype=np.int64)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        one, other = low + np.flatnonzero(side[low:high] == 0), low + np.flatnonzero(side[low:high] == 1)
        near = rows[one] @ rows[other].T >= SIMILAR
        links[one], links[other] = near @ copies[other], copies[one] @ near
    held = np.flatnonzero(links)
    return pa.record_batch({name: _array(table, name).take(pa.array(held)) for name in ("a", "b", "digest")}
                           | {"n": links[held]})


def _balls(distinct: DataFrame) -> DataFrame:
    """digest, ball, centre and angle of the vectors close enough to the centre of a group of near copies.

    A vector goes to the first vector of its buckets that it meets most often, twice at least.
    """
    buckets = distinct.select("digest", F.explode("buckets").alias("bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("digest").alias("ball"), F.count("*").alias("n")).where("n > 1")
    met = buckets.join(firsts, "bucket").groupBy("digest", "ball").agg(F.count("*").alias("n")).where("n > 1")
    chosen = met.groupBy("digest").agg(F.max_by("ball", F.struct("n", "ball")).alias("ball"))
    members = staged(distinct.drop("buckets").join(chosen, "digest"), "near-copies")
    kind = "float32" if dict(distinct.dtypes)["embedding"] == "array<float>" else "float64"
    # Stored, so that the join below reads plain shuffles, which adaptive execution splits for large groups.
    centres = staged(members.groupBy("ball").agg(
        Summarizer.mean(array_to_vector(F.col("embedding").cast("array<double>"))).alias("mean"),
        F.count("*").alias("n")).where("n > 1").select("ball", vector_to_array("mean", kind).alias("centre")), "centres")
    inside = members.join(centres, "ball").withColumn("angle", _angle("embedding", "centre")).where(
        F.col("angle") <= math.acos(SIMILAR) / 2 - _SAFE)
    # A ball's name must differ from that of its first vector, which may lie outside.
    return inside.select("digest", F.concat("ball", F.lit(b"*")).alias("ball"), "centre", "angle")


def _unit_pairs(buckets: DataFrame, units: DataFrame) -> DataFrame:
    """a, b and sure of units that share a bucket and may hold linked vectors; each pair once."""
    shared = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                           F.count("*").alias("n")).where("n > 1").drop("n")
    placed = buckets.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("unit"), "blocks").cast("int"))
    rows = placed.join(units.select("unit", "centre", "radius"), "unit").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "unit", "centre", "radius")
    key = ["bucket", "low", "high"]
    pairs = rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _by_run(key, _compare_units), "a binary, b binary, sure boolean")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "sure").distinct()


def _open_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """a, b, digest and n: vectors of units whose pair the radii leave open, with their links across."""
    sizes = members.groupBy("unit").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    sized = pairs.join(sizes.withColumnsRenamed({"unit": "a", "blocks": "of_a"}), "a").join(
        sizes.withColumnsRenamed({"unit": "b", "blocks": "of_b"}), "b")
    sides = []
    for side, (mine, theirs) in enumerate((("a", "b"), ("b", "a"))):
        block = F.pmod(F.xxhash64("digest"), F.col(f"of_{mine}")).cast("int").alias(f"in_{mine}")
        sides.append(sized.join(members.withColumnRenamed("unit", mine), mine).select(
            "a", "b", F.lit(side).alias("side"), "digest", "copies", F.col("embedding").alias("centre"), block,
            F.explode(F.sequence(F.lit(0), F.col(f"of_{theirs}") - 1)).alias(f"in_{theirs}")))
    key = ["a", "b", "in_a", "in_b"]
    return sides[0].unionByName(sides[1]).repartition(*key).sortWithinPartitions(*key).mapInArrow(
        _by_run(key, _count_between), "a binary, b binary, digest binary, n long")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    sign = _signer(*hash_shape(vectors.count()))
    signed = staged(vectors.select("vec_id", "embedding", sign("embedding").alias("s")).select(
        "vec_id", "embedding", "s.*"), "signed-vectors")
    distinct = staged(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.any_value("embedding").alias("embedding"),
        F.any_value("buckets").alias("buckets")), "distinct-vectors")
    balls = staged(_balls(distinct), "balls")
    placed = staged(distinct.join(balls.select("digest", "ball"), "digest", "left").withColumn(
        "unit", F.coalesce("ball", "digest")).drop("ball"), "placed-vectors")
    extent = balls.groupBy(F.col("ball").alias("unit")).agg(
        F.any_value("centre").alias("centre"), F.max("angle").alias("radius"))
    single = placed.join(balls.select("digest"), "digest", "left_anti")
    units = staged(
        single.select("unit", F.col("embedding").alias("centre"), F.lit(0.0).alias("radius")).unionByName(extent)
        .join(placed.groupBy("unit").agg(F.sum("copies").alias("size"), F.min("first_id").alias("first_id")), "unit"),
        "units")
    buckets = placed.select("unit", F.explode("buckets").alias("bucket")).distinct()
    pairs = staged(_unit_pairs(buckets, units), "unit-pairs")
    opened = staged(_open_links(pairs.where("NOT sure").select("a", "b"), placed.select(
        "unit", "digest", "copies", "embedding")), "open-links")
    sure = pairs.where("sure").select("a", "b")
    edges = sure.unionByName(opened.select("a", "b").distinct())
    labels = connected_components(units.select("unit"), edges, "unit")
    firsts = units.join(labels, "unit").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = sure.unionByName(sure.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(
        units.select(F.col("unit").alias("b"), "size"), "b").groupBy(F.col("a").alias("unit")).agg(
        F.sum("size").alias("linked"))
    of_unit = units.join(labels, "unit").join(firsts, "component").join(linked, "unit", "left").select(
        "unit", "component_id", (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("of_unit"))
    of_vector = placed.select("digest", "unit").join(of_unit, "unit").join(
        opened.groupBy("digest").agg(F.sum("n").alias("across")), "digest", "left")
    return signed.select("vec_id", "digest").join(of_vector, "digest", "left").select(
        "vec_id",
        F.coalesce(F.col("of_unit") + F.coalesce("across", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
