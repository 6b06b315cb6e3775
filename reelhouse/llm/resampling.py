"""Draw documents that resemble a target collection, by importance resampling.

Every run of one to three words is a feature and falls into one of 10,000
buckets. A bucket is worth the logarithm of its frequency in the target over
its frequency in the corpus, and a document the sum over its features. Gumbel
noise drawn from the document's id turns the highest sums into a sample without
replacement in which each document counts by its weight.

The sample is cut by a threshold, not by a global sort: count jobs over the
stored scores narrow the range that holds the cut-off score, then the range of
ids among the documents tied at it. Only the drawn rows are range-partitioned
and ranked.

Defined results: a text that is null or has no words has weight 0; a document
without an id is weighed but has no score and is never drawn; of repeated rows
that straddle the cut-off only as many are drawn as still fit; an empty table
gives an empty result. Bytes outside ASCII belong to words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import staged
from reelhouse.operators.writes import assign_keys

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
_STRETCH = 1 << 20
_CUTS = 15  # thresholds counted in one job: four halvings at once

# Letters in lower case, digits and bytes outside ASCII stay; all else separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all features, for one stretch of the text after the other."""
    tail: list[bytes] = []  # the last two words, which begin features that end in the next stretch
    at = 0
    while at < len(text):
        end = at + _STRETCH
        while end < len(text) and _WORD_BYTES[text[end]] != 32:
            end += 1
        known, words = len(tail), tail + text[at:end].translate(_WORD_BYTES).split()
        at, tail = end, words[-2:]
        # A checksum can be continued: that of "a b" goes on from that of "a" with " b".
        spaced = [b" " + word for word in words]
        single = list(map(crc32, words))
        double = list(map(crc32, spaced[1:], single))
        triple = list(map(crc32, spaced[2:], double))
        new = single[known:] + double[max(known - 1, 0):] + triple[max(known - 2, 0):]
        yield len(words) - known, np.array(new, dtype=np.int64) % BUCKETS


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for text in batch.column("text"):
            yield (text.as_py() or "").encode()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for text in _texts(batches):
        for _, buckets in feature_buckets(text):
            counts += np.bincount(buckets, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": held, "n": counts[held]})


def feature_counts(docs: DataFrame) -> list[int]:
    """How many features of all texts fall into each bucket."""
    found = docs.select("text").mapInArrow(_count_features, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = [0] * BUCKETS
    for bucket, n in found.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the smoothed log ratio of each bucket's frequency in the target to that in the corpus."""
    of_corpus, of_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return [math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
            for s, t in zip(corpus, target, strict=True)]


def noise(doc_id: int) -> int:
    """Thousandths of a Gumbel draw that depends on the id alone."""
    h = int(hashlib.sha256(f"{SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _weigher(gains: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    worth = np.array(gains, dtype=np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, _texts(iter([batch])), strict=True):
                words = features = weight = 0
                for n, buckets in feature_buckets(text):
                    words, features = words + n, features + len(buckets)
                    weight += int(worth[buckets].sum())
                rows.append((doc_id, words, features, weight, None if doc_id is None else weight + noise(doc_id)))
            names = ("doc_id", "n_words", "n_features", "weight", "score")
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [[]] * 5, names=names)

    return weigh


def _last_value_reaching(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest whole number that at least ``wanted`` values reach, and how many lie above it."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0  # values over ``high``
    while low < high:
        cuts = sorted({low + 1 + (high - low) * k // (_CUTS + 1) for k in range(_CUTS + 1)})
        counts = rows.agg(*[F.count_if(value >= F.lit(cut)) for cut in cuts]).first()
        reached = [cut for cut, n in zip(cuts, counts, strict=True) if n >= wanted]
        missed = [(cut, n) for cut, n in zip(cuts, counts, strict=True) if n < wanted]
        low = max(reached, default=low)
        if missed:
            high, above = missed[0][0] - 1, missed[0][1]
    return low, above


def draw(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with the rank of each drawn document; null for the others.

    ``scored`` must be stored, since several jobs count over it.
    """
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    pool = scored.where(able)
    wanted = pool.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, above = _last_value_reaching(pool, F.col("score"), wanted)
    tied = pool.where(F.col("score") == score)
    last_id, _ = _last_value_reaching(tied, -F.col("doc_id"), wanted - above)
    chosen = able & ((F.col("score") > score) | (F.col("score") == score) & (-F.col("doc_id") >= last_id))
    ranked = assign_keys(scored.where(chosen).withColumn("_best", -F.col("score")), "rank", ["_best", "doc_id"])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~F.coalesce(chosen, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*others.columns).unionByName(others)


def sample_like(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document, drawn to resemble the texts of ``target``."""
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    scored = docs.select("doc_id", "text").mapInArrow(
        _weigher(gains), "doc_id long, n_words long, n_features long, weight long, score long")
    return draw(staged(scored, "sample-scores")).select("doc_id", "n_features", "weight", "score", "rank")
