"""Scoring texts with a weighted backoff automaton of word n-grams.

Words, word pairs and word triples of the training texts are counted over the
whole corpus, and every pair and triple that occurs at least twice belongs to
the model, however large the corpus is. It has an interpolated, absolutely
discounted probability; what discounting leaves over in a context goes to the
next shorter one. A word that training texts lack has the probability that
discounting left for all such words together.

As an automaton, contexts are states. A state has an arc for each word that the
model knows after it, and a failure arc to the next shorter context that costs
the weight left over. A text is scored in one pass from left to right: the
current state follows the next word's arc, after as many failures as it takes.

The whole automaton is never in one place. Texts are packed into chunks, and each
chunk builds the states and arcs that its own texts can meet. It learns their
weights in rounds: n-grams are dealt out in parts by their hashes, every chunk
sends each of its different n-grams once to its part and is told the sum over
all chunks. First come words and pairs; then triples, of which only those can
occur twice whose pairs do; last, how much weight the contexts keep.

Tokens are words, with A-Z in lower case, and one end per text. Defined
results: a null text has only its end; a null id counts as the text "null"
when texts are divided; repeated rows are learnt and scored each; without
training tokens all scores are those of an unknown word.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.staging import staged
from reelhouse.llm.words import hash_words, mix

#: How often a pair or triple must occur to have a probability of its own.
LEAST = 2
DISCOUNT = 0.5
#: Stands for the end of a text among the word hashes.
END = np.int64(-1)
#: Tokens of a chunk, unless one text alone has more, and those whose n-grams share a part.
CHUNK = 1 << 20
PART = 1 << 21

_STRETCH = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "chunk string, part int, grams binary, amounts binary"
_TOLD = "chunk string, part int, sums binary"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in ten, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("null"))) % 10 == 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, with an end after each, and the number of tokens of each text."""
    hashes, counts = hash_words(texts, lower=True)
    tokens = np.insert(hashes.view(np.int64), np.cumsum(counts), END)
    return tokens, counts + 1


def _squeezed(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then their second ones and so on, as most of the upper bytes are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: each word's hash once, and the tokens as places among them."""
    for batch in batches:
        ids, held, texts = batch.columns
        tokens, sizes = _tokens(texts)
        ends = np.cumsum(sizes)
        breaks = (np.flatnonzero(np.diff((ends - 1) // CHUNK)) + 1).tolist()
        for low, high in zip([0, *breaks], [*breaks, len(sizes)], strict=True):
            if low == high:
                continue
            words, places = np.unique(tokens[ends[low] - sizes[low]:ends[high - 1]], return_inverse=True)
            bounds = pa.array([0, high - low], pa.int32())
            yield pa.record_batch({
                "doc_ids": pa.ListArray.from_arrays(bounds, ids[low:high]),
                "held": pa.ListArray.from_arrays(bounds, held[low:high]),
                "n_tokens": pa.array([len(places)], pa.int64()),
                "sizes": pa.ListArray.from_arrays(bounds, pa.array(sizes[low:high], pa.int64())),
                "words": pa.array([_squeezed(np.diff(words, prepend=0))], pa.binary()),
                "places": pa.array([_squeezed(places.astype(np.int32))], pa.binary())})


class Chunk:
    """The n-grams of a chunk, by length; the empty one is the only one without words.

    ``grams[n]`` are the hashes of the different n-grams and ``at[n]`` tells which of
    them ends at each token (-1: none). Without its last word an n-gram is its
    ``context``, without its first its ``suffix``.
    """

    def __init__(self, row: pa.Table):
        self.row = row
        self.sizes = row.column("sizes")[0].values.to_numpy()
        self.words = np.cumsum(_restored(row.column("words")[0].as_py(), np.uint64), dtype=np.uint64)
        tokens = _restored(row.column("places")[0].as_py(), np.int32).astype(np.int64)
        self.inside = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.learnt = np.repeat(~row.column("held")[0].values.to_numpy(zero_copy_only=False), self.sizes)
        none = np.zeros(len(self.words), np.int64)
        self.grams, self.at = [np.zeros(1, np.uint64), self.words], [np.zeros(len(tokens), np.int64), tokens]
        self.last, self.context, self.suffix = [none[:0], np.arange(len(none))], [none[:0], none], [none[:0], none]

    def lengthen(self, counts: np.ndarray | None = None) -> None:
        """Find the n-grams that are one word longer; with ``counts``, only where both their parts occur often enough."""
        ends = self.at[-1]
        before = np.concatenate(([-1], ends[:-1]))
        found = np.flatnonzero((self.inside >= len(self.grams) - 1) & (before >= 0) & (ends >= 0))
        if counts is not None:
            found = found[(counts[before[found]] >= LEAST) & (counts[ends[found]] >= LEAST)]
        keys, first, which = np.unique(
            before[found] * len(self.words) + self.at[1][found], return_index=True, return_inverse=True)
        context, last = np.divmod(keys, max(len(self.words), 1))
        self.suffix.append(ends[found[first]])
        self.context.append(context)
        self.last.append(last)
        self.grams.append(mix(self.grams[-1][context] * _STEP + self.words[last]))
        at = np.full(len(ends), -1)
        at[found] = which
        self.at.append(at)

    def trained(self, n: int) -> np.ndarray:
        """How often each n-gram occurs in this chunk's training texts."""
        ends = self.at[n][self.learnt]
        return np.bincount(ends[ends >= 0], minlength=len(self.grams[n]))

    def contexts(self, counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The empty n-gram and all words and pairs that others may continue twice, and where these stand in ``grams``."""
        places = [np.flatnonzero(np.abs(counts[n]) >= LEAST) for n in (1, 2)]
        return [self.grams[0], *[self.grams[n][at] for n, at in enumerate(places, 1)]], places

    def kept(self, n: int, counts: np.ndarray) -> np.ndarray:
        """This chunk's part in the weight, as a count, that each context of n - 1 words keeps for known next words.

        The discount is taken off by the first chunk that holds an n-gram; its count is negative.
        """
        amounts = np.where(np.abs(counts) >= LEAST, self.trained(n) - DISCOUNT * np.signbit(counts), 0.0)
        return np.bincount(self.context[n], amounts, len(self.grams[n - 1]))

    def automaton(self, counts: list[np.ndarray], kept: list[np.ndarray], distinct: int) -> Automaton:
        """``counts`` and ``kept`` by length; ``distinct`` is the number of different words of all training texts."""
        total = max(int(counts[0][0]), 1)
        chance = [np.where(counts[1] > 0, counts[1] - DISCOUNT, max(DISCOUNT * distinct, 1.0)) / total]
        left = [1 - k / np.maximum(c, 1) for k, c in zip(kept, counts[1:], strict=False)]
        first = np.cumsum([0, *map(len, self.grams)])  # states and arcs are numbered through all lengths
        keys = [self.last[1]]
        for n in range(2, len(self.grams)):
            share = (counts[n] - DISCOUNT) / np.maximum(counts[n - 1][self.context[n]], 1)
            chance.append(share + left[n - 2][self.context[n]] * chance[-1][self.suffix[n]])
            keys.append((first[n - 1] + self.context[n]) * len(self.words) + self.last[n])
        known = [np.arange(len(self.words)), *[np.flatnonzero(c >= LEAST) for c in counts[2:]]]
        arcs = np.concatenate([k[i] for k, i in zip(keys, known, strict=True)])
        weight = np.log10(np.concatenate([c[i] for c, i in zip(chance, known, strict=True)]))
        longest = len(self.grams) - 1
        to = [first[n] + i if n < longest else first[n - 1] + self.suffix[n][i] for n, i in enumerate(known, 1)]
        failure = [np.zeros(1, np.int64), *[first[n - 1] + self.suffix[n] for n in range(1, longest)]]
        cost = np.log10(np.concatenate([np.ones(1), *left]))
        return Automaton(len(self.words), arcs, weight, np.concatenate(to), np.concatenate(failure), cost)

    def score(self, counts: list[np.ndarray], kept: list[np.ndarray], distinct: int) -> pa.Table:
        """The result rows of the chunk's texts."""
        total = int(counts[0][0])
        n = counts[1][self.at[1]]
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        return pa.table({
            "doc_id": self.row.column("doc_ids")[0].values, "held_out": self.row.column("held")[0].values,
            "n_tokens": self.sizes, "n_known": np.bincount(text, n > 0).astype(np.int64),
            "train_tokens": np.full(len(self.sizes), total), "base_score": np.bincount(text, base),
            "score": self.automaton(counts, kept, distinct).traverse(self.at[1], self.sizes)})


class Automaton:
    """States and weighted arcs; state 0 is the empty context and has an arc for every word.

    Arcs are numbered. The first ones leave state 0, one for each word in order;
    any other is found under the key state * words + word.
    """

    def __init__(self, words: int, keys: np.ndarray, weight: np.ndarray, to: np.ndarray, failure: np.ndarray, cost: np.ndarray):
        self.words = words
        self.arcs = dict(zip(keys[words:].tolist(), range(words, len(keys)), strict=True))
        self.weight, self.cost = array("d", weight.tobytes()), array("d", cost.tobytes())
        self.to, self.failure = array("q", to.tobytes()), array("q", failure.tobytes())

    def traverse(self, tokens: np.ndarray, sizes: np.ndarray) -> list[float]:
        """The sum of log10 probabilities of each text."""
        find, words, weight, to, failure, cost = self.arcs.get, self.words, self.weight, self.to, self.failure, self.cost
        scores, at = [], 0
        for size in sizes.tolist():
            state, score = 0, 0.0
            for low in range(at, at + size, _STRETCH):
                for word in tokens[low:min(low + _STRETCH, at + size)].tolist():
                    arc = find(state * words + word) if state else word
                    while arc is None:
                        score += cost[state]
                        state = failure[state]
                        arc = find(state * words + word) if state else word
                    score += weight[arc]
                    state = to[arc]
            scores.append(score)
            at += size
        return scores


def _ask(chunk: Chunk, grams: list[np.ndarray], amounts: list[np.ndarray], parts: int) -> pa.Table:
    """An n-gram's part follows from its upper bits, so that parts keep the order of the hashes; they are sent as differences."""
    hashes, sent = np.concatenate(grams), np.concatenate(amounts).astype(np.float64)
    order = np.argsort(hashes, kind="stable")
    hashes, sent = hashes[order], sent[order]
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    used, low = np.unique(part, return_index=True)
    bounds = list(zip(low, np.append(low, len(hashes))[1:], strict=True))
    return pa.table({
        "chunk": pa.array([chunk.row.column("chunk")[0].as_py()] * len(used), pa.string()), "part": used.astype(np.int32),
        "grams": pa.array([_squeezed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in bounds], pa.binary()),
        "amounts": pa.array([_squeezed(sent[a:b]) for a, b in bounds], pa.binary())})


def _sum_up(asked: pa.Table) -> pa.Table:
    """Tell each chunk the sum of all amounts for its n-grams, as a negative number where it is the first to hold one."""
    grams = [np.cumsum(_restored(x.as_py(), np.uint64), dtype=np.uint64) for x in asked.column("grams")]
    amounts = np.concatenate([_restored(x.as_py(), np.float64) for x in asked.column("amounts")])
    _, first, which = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    sums = np.bincount(which, amounts)[which]
    sums[first] *= -1
    told = np.split(sums, np.cumsum([len(x) for x in grams])[:-1])
    return pa.table({"chunk": asked.column("chunk"), "part": asked.column("part"),
                     "sums": pa.array([_squeezed(x) for x in told], pa.binary())})


def _told(answers: pa.Table, turn: int, grams: list[np.ndarray]) -> list[np.ndarray]:
    """The sums for the n-grams that were sent in a turn."""
    rows = sorted((r["part"], r["sums"]) for r in answers.to_pylist() if r["turn"] == turn)
    hashes = np.concatenate(grams)
    sums = np.empty(len(hashes))
    sums[np.argsort(hashes, kind="stable")] = np.concatenate([_restored(x, np.float64) for _, x in rows] or [sums[:0]])
    return np.split(sums, np.cumsum([len(g) for g in grams])[:-1])


def _with_counts(row: pa.Table, answers: pa.Table, turn: int) -> tuple[Chunk, list[np.ndarray]]:
    """A chunk's n-grams, with their counts as far as ``turn``, by length; negative where this chunk is the first to hold one."""
    chunk = Chunk(row)
    chunk.lengthen()
    counts = _told(answers, 1, chunk.grams)
    chunk.lengthen(np.abs(counts[2]))
    return chunk, counts if turn == 1 else [*counts, *_told(answers, 2, chunk.grams[3:])]


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all documents with a model of those that aren't held out.

    base_score is that of single words with 0.1 added to each count.
    """
    id_type = docs.schema["doc_id"].dataType
    packed = T.StructType([
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("held", T.ArrayType(T.BooleanType())),
        T.StructField("n_tokens", T.LongType()), T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType()),
        T.StructField("places", T.BinaryType())])
    chunks = staged(docs.select("doc_id", held_out(F.col("doc_id")).alias("held"), "text").mapInArrow(_pack, packed).select(
        F.uuid().alias("chunk"), "*"), "text-chunks")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    parts = int(tokens // PART) + 1

    def ask_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                chunk = Chunk(pa.Table.from_batches([batch.slice(k, 1)]))
                chunk.lengthen()
                amounts = [np.array([chunk.learnt.sum()]), chunk.trained(1), chunk.trained(2)]
                yield from _ask(chunk, chunk.grams, amounts, parts).to_batches()

    def ask_triples(row: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, _ = _with_counts(row, answers, 1)
        return _ask(chunk, chunk.grams[3:], [chunk.trained(3)], parts)

    def ask_contexts(row: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, counts = _with_counts(row, answers, 2)
        grams, places = chunk.contexts(counts)
        new_words = np.array([(np.signbit(counts[1]) & (counts[1] != 0)).sum()])
        kept = [chunk.kept(n, counts[n])[at] for n, at in enumerate(places, 2)]
        return _ask(chunk, grams, [new_words, *kept], parts)

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, counts = _with_counts(row, answers, 2)
        grams, places = chunk.contexts(counts)
        distinct, *found = (np.abs(x) for x in _told(answers, 3, grams))
        kept = [np.zeros(len(g)) for g in chunk.grams[1:3]]
        for amounts, at, sums in zip(kept, places, found, strict=True):
            amounts[at] = sums
        return chunk.score([np.abs(c) for c in counts], kept, int(distinct[0]))

    def summed(asked: DataFrame, turn: int) -> DataFrame:
        return asked.groupBy("part").applyInArrow(lambda t: _sum_up(t), _TOLD).withColumn("turn", F.lit(turn))

    def with_answers(answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType | str) -> DataFrame:
        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda a, b: work(a, b), schema)

    answers = staged(summed(chunks.mapInArrow(ask_pairs, _ASKED), 1), "pair-counts", free_shuffles=True)
    for turn, work in ((2, ask_triples), (3, ask_contexts)):
        answers = answers.unionByName(
            staged(summed(with_answers(answers, work, _ASKED), turn), "gram-sums", free_shuffles=True))
    return with_answers(answers, score, T.StructType([
        T.StructField("doc_id", id_type), T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("train_tokens", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]))
