"""Finding benchmark items inside training documents, also edited ones.

A seed is three words of a benchmark item in order, with up to two words
skipped between them. A first pass over the documents counts the seeds, and a
second one looks for each item's rare seeds only, against a bitmap of fixed size,
and keeps the words around them as regions. Each different region is compared with
every item that it shares a rare seed with. A Smith-Waterman alignment of words
scores the copy, however its words were changed, dropped or added; a full verbatim
copy scores 1. Pairs with too few words in common to reach the least score are not
aligned.

No copy that scores 0.5 or more is lost by looking at rare seeds only. Its
matched words outweigh its edits so far that, in an item of n words, seeds
beginning at n / 3 - 2 or more of them survive. So all but one of these many
beginnings, the most common ones, can be passed over. This holds from seven words
on; shorter items are found unless many words were put between theirs.

Case and punctuation at either end of words are ignored. Defined results: null or
empty texts match nothing, nor do items of fewer than three words; repeated
items are compared once per id and text; empty tables give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.staging import staged
from reelhouse.llm.words import hash_words, mix

#: How far the second word of a seed lies behind the first, and the third behind the second.
STEPS = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)]
BITS = 1 << 26
LEAST_SCORE = 0.5

_ALIGNED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("begin", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
_SEED = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("seed", T.LongType())])
_REGION = "array<struct<region:string,start:int,words:array<bigint>,seeds:array<bigint>>>"


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_ids(texts: pa.Array) -> pa.Array:
    """The folded word hashes of a text."""
    hashes, counts = hash_words(texts, fold=True)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                    pa.array(hashes.view(np.int64)))


def _join(*words: np.ndarray) -> np.ndarray:
    joined = words[0]
    for word in words[1:]:
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + word)
    return joined


def find_seeds(hashes: np.ndarray, counts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All seeds whose three words are ``known``, and the index of each one's first word, in ascending order."""
    ends = np.repeat(np.cumsum(counts), counts)
    found, begins = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for near, far in STEPS:
        n = max(len(hashes) - near - far, 0)
        at = np.flatnonzero(known[:n] & known[near:near + n] & known[near + far:near + far + n])
        at = at[at + near + far < ends[at]]
        found.append(_join(hashes[at], hashes[at + near], hashes[at + near + far]))
        begins.append(at)
    order = np.argsort(np.concatenate(begins), kind="stable")
    return np.concatenate(found)[order], np.concatenate(begins)[order]


@F.arrow_udf(T.ArrayType(_SEED))
def item_seeds(texts: pa.Array) -> pa.Array:
    """The seeds of a text, and which word each begins with."""
    hashes, counts = hash_words(texts, fold=True)
    found, at = find_seeds(hashes, counts, np.ones(len(hashes), dtype=bool))
    starts = np.concatenate(([0], np.cumsum(counts)))
    bounds = np.searchsorted(at, starts)
    inside = at - np.repeat(starts[:-1], np.diff(bounds))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(inside, pa.int32()), pa.array(found.view(np.int64))], ["at", "seed"]))


def _bitmap(hashes: DataFrame) -> bytes:
    """One bit per value of ``hash``, in a bitmap whose size doesn't depend on their number."""
    bit = F.pmod("hash", F.lit(BITS)) + 1  # Spark numbers the bits of a bitmap from 1
    parts = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = bytearray(BITS // 8 + 4096)
    for row in parts:  # at most BITS / 32768 rows of 4 kB
        out[(row["part"] - 1) * 4096:row["part"] * 4096] = row["bits"]
    return bytes(out)


def _seed_counts(docs: DataFrame, bitmap: bytes) -> DataFrame:
    """How often each possible seed (``seed``, ``n``) occurs in the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            for k in range(0, len(batch), 500):
                found, _ = _hits(*hash_words(batch.column(0)[k:k + 500], fold=True), bits)
                seeds, n = np.unique(found.view(np.int64), return_counts=True)
                yield pa.record_batch({"seed": seeds, "n": n})

    return docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))


def _regions(docs: DataFrame, bitmap: bytes, around: int) -> DataFrame:
    """Stretches of each document that hold possible seeds, with ``around`` words on either side.

    Regions of the same words have the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf(_REGION)
    def find(texts: pa.Array) -> pa.Array:
        bits = np.frombuffer(shared.value, dtype=np.uint8)
        out: list[list[dict]] = []
        for k in range(0, len(texts), 500):
            out += _search(texts[k:k + 500], bits, around)
        return pa.array(out, type=pa.list_(pa.struct([
            ("region", pa.string()), ("start", pa.int32()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64()))])))

    found = docs.select("doc_id", F.explode(find("text")).alias("r"))
    return found.select("r.region", "doc_id", "r.start", "r.words", "r.seeds")


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.int64) % BITS
    return ((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)


def _hits(hashes: np.ndarray, counts: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = find_seeds(hashes, counts, _held(bits, hashes))
    held = _held(bits, found)
    return found[held], at[held]


def _search(texts: pa.Array, bits: np.ndarray, around: int) -> list[list[dict]]:
    hashes, counts = hash_words(texts, fold=True)
    found, at = _hits(hashes, counts, bits)
    ends = np.cumsum(counts)
    text = np.searchsorted(ends, at, side="right")
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    breaks = np.flatnonzero((np.diff(at) > around) | (np.diff(text) > 0)) + 1
    for group in np.split(np.arange(len(at)), breaks) if len(at) else []:
        t = int(text[group[0]])
        begin = int(ends[t] - counts[t])
        low = max(begin, int(at[group[0]]) - around)
        high = min(int(ends[t]), int(at[group[-1]]) + 1 + around)
        name = hashlib.blake2b(hashes[low:high].tobytes(), digest_size=16).hexdigest()
        out[t].append({"region": name, "start": low - begin, "words": hashes[low:high].view(np.int64),
                       "seeds": np.unique(found[group]).view(np.int64)})
    return out


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment: its score against a verbatim copy's, and where it begins and ends in ``text``.

    A matching word counts 2; a changed, missing or added word costs 1.
    """
    columns = np.arange(len(text) + 1)
    score = np.zeros(len(text) + 1, dtype=np.int64)
    origin = columns.copy()
    best, begin, end = 0, 0, 0
    for word in item:
        slant = score[:-1] + np.where(text == word, 2, -1)
        down = score[1:] - 1
        now = np.concatenate(([0], np.maximum(slant, down)))
        came = np.concatenate(([0], np.where(slant >= down, origin[:-1], origin[1:])))
        fresh = now <= 0
        now[fresh], came[fresh] = 0, columns[fresh]
        # An added word costs 1 a column, so the best start to the left is a running maximum.
        ahead = now + columns
        top = np.maximum.accumulate(ahead)
        source = np.maximum.accumulate(np.where(ahead == top, columns, 0))
        score, origin = top - columns, came[source]
        k = int(score.argmax())
        if score[k] > best:
            best, begin, end = int(score[k]), int(origin[k]), k
    return best / (2 * max(len(item), 1)), begin, end


def alignment(least_score: float) -> Callable:
    """Alignments of items and texts, with a score of 0 where ``least_score`` is out of reach."""
    @F.arrow_udf(_ALIGNED)
    def aligned(items: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(items, texts, strict=True):
            item, text = a.values.to_numpy(), b.values.to_numpy()
            # The score is at most the share of the item's words that the text holds.
            reachable = np.isin(item, text).sum() >= least_score * len(item) - 1e-9
            found.append(align(item, text) if reachable else (0.0, 0, 0))
        return pa.array([{"score": s, "begin": b, "end": e} for s, b, e in found],
                        type=pa.struct([("score", pa.float64()), ("begin", pa.int32()), ("end", pa.int32())]))

    return aligned


def _rare(seed_rows: DataFrame, counted: DataFrame) -> DataFrame:
    """The seeds of each item that suffice to find its copies: all but those at its most common beginnings."""
    held = seed_rows.join(counted, "seed")
    common = held.groupBy("item", "n_words", "at").agg(F.sum("n").alias("n")).withColumn(
        "place", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n"), "at")))
    kept = common.where(F.col("place") > F.ceil(F.col("n_words") / 3) - 3).select("item", "at")
    return held.join(kept, ["item", "at"]).select("item", "seed").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, score, and the first and last word of the copy.

    One row per document and item, for the best copy.
    """
    items = staged(benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct().select(
        F.uuid().alias("item"), "item_id", word_ids(F.col("text")).alias("item_words"), item_seeds(F.col("text")).alias("seeds")), "items")
    seed_rows = items.select("item", F.size("item_words").alias("n_words"), F.inline("seeds"))
    words = items.select(F.explode("item_words").alias("hash"))
    counted = _seed_counts(docs, _bitmap(words.unionByName(seed_rows.select(F.col("seed").alias("hash")))))
    rare = staged(_rare(seed_rows, counted), "rare-seeds")
    # A copy over the least score spans at most twice the item's words.
    around = 2 * (items.agg(F.max(F.size("item_words"))).first()[0] or 0)
    regions = staged(_regions(docs.select("doc_id", "text"), _bitmap(words.unionByName(rare.select(F.col("seed").alias("hash")))), around),
                     "seed-regions")
    # Copies of a region are aligned once, and their documents joined to the result.
    distinct = staged(regions.select("region", "words", "seeds").dropDuplicates(["region"]), "distinct-regions")
    pairs = distinct.select("region", F.explode("seeds").alias("seed")).join(rare, "seed").select("region", "item").distinct()
    aligned = pairs.join(items.select("item", "item_id", "item_words"), "item").join(distinct.select("region", "words"), "region").select(
        "region", "item_id", alignment(least_score)("item_words", "words").alias("a")).where(F.col("a.score") >= least_score)
    good = aligned.join(regions.select("region", "doc_id", "start"), "region")
    best = good.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        F.col("a.score").alias("score"), (F.col("start") + F.col("a.begin")).alias("first_word"),
        (F.col("start") + F.col("a.end") - 1).alias("last_word"))).alias("b"))
    return best.select("doc_id", "item_id", "b.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(leaks, "id", "left_anti").select("row.*")
