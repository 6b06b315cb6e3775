"""Exact token counts for texts of any length.

Ordinary texts go to the tokenizer whole. A huge text is encoded in chunks
that overlap, and neighbouring encodings are spliced where both start a word
at the same place. Such a place is safe: the tokenizer never merges across
words and finds words from left to right without looking back, so from a
common start on, both encodings equal that of the whole text, as long as the
left chunk shows enough text behind it to have decided the words before. If no
common start exists, the overlap is doubled, up to the whole rest of the text.

Defined results: a null text counts as empty; repeated rows are counted each;
extra columns are ignored.
"""

from __future__ import annotations

import functools
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 512
LIMIT = 1024
#: Characters behind a word start that can still change the word before it: the longest contraction.
LOOKAHEAD = 3


class Counter:
    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = [len(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._margin = max([LOOKAHEAD, *special])
        self._chunk, self._overlap = chunk, overlap

    def count_batch(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts = [0] * len(texts)
        small: list[int] = []
        size = 0
        for i, text in enumerate([*texts, None]):
            if text is None or size > 4 * self._chunk:
                found = self._tokenizer.encode_batch_fast([texts[k] for k in small], add_special_tokens=False)
                for k, encoding in zip(small, found, strict=True):
                    counts[k] = len(encoding)
                small, size = [], 0
            if text is None:
                break
            if len(text) > self._chunk:
                counts[i] = self.count_huge(text)
            else:
                small.append(i)
                size += len(text)
        return counts

    def _starts(self, text: str, begin: int, end: int) -> tuple[dict[int, int], int]:
        """Where words start in text[begin:end], each with the number of tokens before it; the number of tokens."""
        encoding = self._tokenizer.encode(text[begin:end], add_special_tokens=False)
        words, offsets = encoding.word_ids, encoding.offsets
        starts = {begin + offsets[i][0]: i for i in range(len(words)) if i == 0 or words[i] != words[i - 1]}
        return starts, len(words)

    def count_huge(self, text: str) -> int:
        total, begin, end, first = 0, 0, self._chunk, 0
        starts, n = self._starts(text, begin, end)
        while end < len(text):
            overlap = self._overlap
            while True:
                # The last place whose words before it are decided within this chunk.
                seen = text[begin:end - self._margin].rstrip()
                decided = begin + len(seen) - 1
                then = max(end - overlap, begin + 1)
                to = min(then + self._chunk, len(text))
                following, m = self._starts(text, then, to)
                common = next((p for p in following if then < p <= decided and starts.get(p, -1) > first), None)
                if common is not None:
                    break
                overlap *= 2
                if overlap > self._chunk // 2:  # one word fills the overlap: see more of the text at once
                    end = min(end + overlap, len(text))
                    starts, n = self._starts(text, begin, end)
                    if end == len(text):
                        return total + n - first
            total += starts[common] - first
            begin, end, starts, n, first = then, to, following, m, following[common]
        return total + n - first


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Counter(definition)


def n_tokens(text: Column, tokenizer_path: str | None = None) -> Column:
    """The number of tokens of a string column under a tokenizer file (.json)."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition)
        found: list[int] = []
        for k in range(0, len(texts), 256):
            found += counter.count_batch([x or "" for x in texts[k:k + 256].to_pylist()])
        return pa.array(found, type=pa.int64())

    return count(text)


def count_documents(docs: DataFrame, tokenizer_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          n_tokens(F.col("text"), tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
