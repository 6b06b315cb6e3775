"""Near duplicates by ProbMinHash, banding and verification.

A text is the weighted set of its five-word shingles. Every shingle sends
arrivals of a Poisson process whose rate is its weight; each arrival falls on
one of the signature's components, which keeps the shingle that reached it
first. Once all components are taken, shingles whose next arrival comes later
than the slowest component are done, so long texts stop early. Two texts agree
in a component with their probability Jaccard similarity. A text that repeats
shingles also gets a signature with equal weights, since passages that only one
text repeats lower the weighted similarity. Texts that agree in a whole band
become candidates, and exact Jaccard similarity decides.

Exact copies are collapsed first. Candidate links are joined into candidate
groups, and a group is verified as a whole, so a link between different texts
is found even where one of its own bands missed it. Groups with many different
texts are cut into blocks, and every pair of blocks is compared in a task of
its own.

Defined results: texts of fewer than five words are duplicates of exact copies
only; a null text is nobody's duplicate; equal ids with different texts are
judged by text; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from reelhouse.llm.staging import staged
from reelhouse.llm.words import hash_words, mix, windows
from reelhouse.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 32, 6
BLOCK = 1000

_STEP = np.uint64(0xD1342543DE82EF95)


def signature(shingles: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The ProbMinHash signature: for each component, the shingle that arrives first."""
    first = np.full(size, np.inf)
    taken = np.zeros(size, dtype=np.uint64)
    clock = np.zeros(len(shingles))
    drawn = 0
    while len(shingles):
        # Enough arrivals at once to fill the signature about once; later ones change nothing.
        n = max(1, 2 * size // len(shingles))
        draws = np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64) * _STEP
        bits = mix(shingles[:, None] + draws)
        gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        place = (mix(bits) % np.uint64(size)).astype(np.int64)
        better = times < first[place]
        who, _ = np.nonzero(better)
        when, where = times[better], place[better]
        latest = np.argsort(-when, kind="stable")  # the earliest is written last and stays
        first[where[latest]], taken[where[latest]] = when[latest], shingles[who[latest]]
        clock, drawn = times[:, -1], drawn + n
        on = clock < first.max()
        shingles, weights, clock = shingles[on], weights[on], clock[on]
    return taken


def _signature_bands(texts: pa.Array) -> list[list[int]]:
    hashes, counts = hash_words(texts)
    ends = np.cumsum(counts)
    found, at = windows(hashes, counts, SHINGLE)
    bounds = np.searchsorted(at, np.concatenate(([0], ends)))
    salt = np.arange(BANDS, dtype=np.uint64) * _STEP
    out: list[list[int]] = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if low == high:
            out.append([])
            continue
        shingles, n = np.unique(found[low:high], return_counts=True)
        keys: set[int] = set()
        for weights in [np.ones(len(n)), 1 + np.log(n)][:1 + int(n.max() > 1)]:
            rows = signature(shingles, weights, BANDS * ROWS).reshape(BANDS, ROWS)
            band = salt
            for k in range(ROWS):
                band = mix(band * _STEP + rows[:, k])
            keys.update(band.view(np.int64).tolist())
        out.append(sorted(keys))
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def bands(texts: pa.Array) -> pa.Array:
    """Bucket keys of a text, one per band and signature; none for texts without shingles."""
    out: list[list[int]] = []
    for k in range(0, len(texts), 1000):
        out += _signature_bands(texts[k:k + 1000])
    return pa.array(out, type=pa.list_(pa.int64()))


def _linked(groups: np.ndarray, sets: list[np.ndarray], similar: float) -> np.ndarray:
    """Component labels of texts linked by Jaccard similarity; with two groups, only links across count."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(shingle, kind="stable")
    posted = owner[by_shingle]
    first = np.searchsorted(shingle[by_shingle], np.arange(shingle.max() + 2 if n else 1))
    label = np.arange(n)
    across = len(np.unique(groups)) > 1
    at = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(n):
        if across and groups[i] != groups[0]:
            continue
        mine = shingle[at[i]:at[i + 1]]
        lengths = first[mine + 1] - first[mine]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(posted[np.repeat(first[mine], lengths) + steps], minlength=n)
        near = shared >= similar * (sizes + sizes[i] - shared) - 1e-9
        if across:
            near &= groups != groups[i]
            near[i] = True
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _verify(table: pa.Table) -> pa.Table:
    """Links of one pair of blocks: each text with the first one of its component."""
    keys = table.column("digest").to_pylist()
    texts = table.column("text").combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    hashes, counts = hash_words(texts)
    found, at = windows(hashes, counts, SHINGLE)
    bounds = np.searchsorted(at, np.concatenate(([0], np.cumsum(counts))))
    sets = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    label = _linked(table.column("block").to_numpy(), sets, SIMILAR)
    links = [(keys[i], keys[k]) for i, k in enumerate(label.tolist()) if i != k]
    return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})


def _candidate_links(texts: DataFrame) -> DataFrame:
    """Each text of a shared bucket with the bucket's first text: a star, not all pairs."""
    buckets = texts.select("digest", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("digest").alias("b"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(shared.select("bucket", "b"), "bucket").select(F.col("digest").alias("a"), "b").where("a != b").distinct()


def _members(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("digest")), links, "digest")


def near_duplicate_classes(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id, digest of the text, class_id (the smallest id of the class), and the class's keeper.

    ``keeper`` is the digest of the text that stands for the class.
    """
    signed = staged(docs.select("doc_id", F.md5("text").alias("digest"), bands(F.col("text")).alias("bands")), "signatures")
    texts = staged(signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")), "distinct-texts")
    candidates = _members(staged(_candidate_links(texts), "candidate-links"))
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("n"))
    placed = candidates.join(blocks, "component").join(texts.select("digest", "first_id"), "digest").select(
        "component", "digest", "first_id", "n", F.pmod(F.xxhash64("digest"), F.col("n")).cast("int").alias("block"))
    whole = docs.select(F.col("doc_id").alias("first_id"), F.md5("text").alias("digest"), "text")
    pairs = placed.join(whole, ["first_id", "digest"]).select(
        "component", "digest", "text", "block",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.struct(
            F.least("block", k).alias("low"), F.greatest("block", k).alias("high")))).alias("pair"))
    links = staged(pairs.groupBy("component", "pair").applyInArrow(
        lambda t: _verify(t), "a string, b string"), "verified-links")
    groups = _members(links)
    first = texts.select("digest", "first_id").join(groups, "digest", "left").select(
        "digest", F.coalesce("component", "digest").alias("component"), "first_id")
    keepers = first.groupBy("component").agg(F.min(F.struct("first_id", "digest")).alias("keeper"))
    classes = first.join(keepers, "component").select(
        "digest", F.col("keeper.first_id").alias("class_id"), F.col("keeper.digest").alias("keeper"))
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", "digest", F.coalesce("class_id", "doc_id").alias("class_id"), "keeper")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near duplicates, with its own columns; texts that are null stay."""
    stays = near_duplicate_classes(docs.select("doc_id", "text")).where(
        (F.col("digest") == F.col("keeper")) & (F.col("doc_id") == F.col("class_id"))).select("doc_id", "digest").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.md5("text").alias("digest"))
    kept = rows.where(F.col("digest").isNotNull()).join(
        stays.select(F.col("doc_id").alias("id"), "digest"), ["id", "digest"])
    copy = F.row_number().over(W.partitionBy("id", "digest").orderBy(F.lit(1)))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*").unionByName(
        rows.where(F.col("digest").isNull()).select("row.*"))


def report(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document."""
    return near_duplicate_classes(docs.select("doc_id", "text")).select("doc_id", "class_id")
