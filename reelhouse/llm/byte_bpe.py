"""Byte-level BPE encoding and decoding by merge ranks.

A text is cut by the split pattern, and each piece is merged by itself: the
adjacent pair with the lowest rank first, the leftmost of equals. A segment
tree over the byte positions of a piece keeps that pair at its root; a merge
changes the entries of the merged position and its live neighbours, so it
costs a logarithmic number of updates however long the piece is. Short pieces
are merged side by side as rows of numpy arrays, long ones singly.

Defined results: a null text encodes like an empty one, to no ids; null ids
decode to nothing; other columns pass through untouched.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single spaces and line ends between words, or a zero.
_ODD = regex.compile(r"\s\s|[^\S \n]|^\s|\s$|\0")
_CUT = regex.compile(r"(?<=\S)(?=\s)")

_NONE = 1 << 60
_SIDE_BY_SIDE = 32
_CACHED = 400_000
_TOGETHER = 4_000_000


class Encoder:
    """Encodes and decodes by the ranks of one vocabulary; remembers common stretches of text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._find = regex.compile(pattern).findall
        self._default = pattern == PATTERN
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        keys = np.fromiter(self._pairs, dtype=np.int64, count=len(self._pairs))
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _NONE)
        self._ranks = np.append(np.fromiter(self._pairs.values(), dtype=np.int64, count=len(keys))[order], _NONE)
        self._known: dict[str, bytes] = {}

    def encode_batch(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(self._stretches(text or ""))
            chars += len(text or "")
            if chars > _TOGETHER:
                out += self._encode_group(group)
                group, chars = [], 0
        return out + self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> list[bytes]:
        """Look up all stretches, after merging those that are new in one go."""
        if len(self._known) > _CACHED:
            self._known.clear()
        self._learn(set().union(*group).difference(self._known))
        return [b"".join(map(self._known.__getitem__, parts)) for parts in group]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, array("I", ids)))

    def _stretches(self, text: str) -> list[str]:
        """Keys of parts of ``text`` that the pattern splits separately, as it never looks back.

        A match always begins at white space after another character. The key of
        a word after a space is the word; any other part has a zero before it.
        """
        if not self._default or _ODD.search(text):
            return ["\0" + x for x in (_CUT.split(text) if self._default else [text])]
        first, *lines = text.split("\n")
        keys = first.split(" ")
        keys[0] = "\0" + keys[0]
        for line in lines:
            keys.append("\0\n")
            at = len(keys)
            keys += line.split(" ")
            keys[at] = "\0" + keys[at]
        return keys

    def _learn(self, keys: set[str]) -> None:
        """Merge the pieces of new parts, those that are new themselves, and remember both."""
        known = self._known
        parts = {}
        new = set()
        for key in keys:
            pieces = self._find(key[1:] if key[:1] == "\0" else " " + key)
            parts[key] = pieces = ["\0" + p if p[0] != " " or p[1:2] in ("", "\0") else p[1:] for p in pieces]
            new.update(pieces)
        new.difference_update(known)
        content = {k: (k[1:] if k[0] == "\0" else " " + k).encode() for k in new}
        short = sorted((k for k in new if len(content[k]) <= _SIDE_BY_SIDE), key=lambda k: len(content[k]))
        width = 2
        while short:
            n = next((i for i, k in enumerate(short) if len(content[k]) > width), len(short))
            if n:
                known.update(zip(short[:n], self._merge_rows([content[k] for k in short[:n]], width), strict=True))
            short, width = short[n:], width * 2
        for k in new:
            if len(content[k]) > _SIDE_BY_SIDE:
                known[k] = self._merge_one(content[k])
        for key, pieces in parts.items():
            if len(pieces) != 1 or pieces[0] != key:
                known[key] = b"".join([known[p] for p in pieces])

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, _NONE where a side is missing (-1) or the pair never merges."""
        keys = (left << 32) | right
        at = np.searchsorted(self._keys, keys)
        at[(left < 0) | (right < 0) | (self._keys[at] != keys)] = -1
        return self._ranks[at]

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes (a power of two), one per row.

        Tree entries are rank * width + position, so the least is the leftmost lowest rank.
        """
        n = len(pieces)
        flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width)
        sizes = np.array([len(p) for p in pieces])
        places = np.arange(width)
        tokens = np.full((n, width + 1), -1, dtype=np.int64)  # column ``width`` stands for "no neighbour"
        tokens[:, :width] = np.where(places < sizes[:, None], self._bytes[flat], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.concatenate(([width], np.arange(width))), (n, 1))
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)

        def entries(left, right, at):
            rank = self._lookup(left, right)
            return np.where(rank == _NONE, _NONE, rank * width + at)

        tree[:, width:] = entries(tokens[:, :width], tokens[:, 1:], places)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        rows = np.arange(n)
        while True:
            rows = rows[tree[rows, 1] != _NONE]
            if not len(rows):
                break
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone] = rank, -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, width + gone] = _NONE
            tree[rows, width + at] = entries(rank, tokens[rows, right], at)
            has = left < width
            tree[rows[has], width + left[has]] = entries(tokens[rows[has], left[has]], rank[has], left[has])
            nodes = np.stack([gone, at, np.where(has, left, at)]) + width
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        live = tokens[:, :width] >= 0
        data = tokens[:, :width][live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.sum(axis=1))
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_one(self, piece: bytes) -> bytes:
        """The same merges for one piece of any length."""
        width = 1 << (len(piece) - 1).bit_length()
        pairs = self._pairs
        tokens = [*self._bytes[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
        end = len(piece)
        after, before = list(range(1, end + 2)), list(range(-1, end))
        tree = [_NONE] * (2 * width)

        def entry(at: int) -> int:
            to = after[at]
            rank = pairs.get((tokens[at] << 32) | tokens[to]) if to < end else None
            return _NONE if rank is None else rank * width + at

        for i in range(end):
            tree[width + i] = entry(i)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            tokens[at], tokens[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            for changed in (gone, at, before[at]):
                if changed < 0:
                    continue
                k = width + changed
                tree[k] = _NONE if changed == gone else entry(changed)
                while k > 1:
                    k >>= 1
                    tree[k] = min(tree[2 * k], tree[2 * k + 1])
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from the lines of a .tiktoken file: a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoder(lines: bytes) -> Encoder:
    return Encoder(read_ranks(lines))


def _vocabulary(path: str | None) -> bytes:
    """The rank file, read once here and sent to the tasks (under 1 MB for 50,000 tokens)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode(text: Column, ranks_path: str | None = None) -> Column:
    """The token ids of a string column, as binary little-endian unsigned 32-bit integers."""
    lines = _vocabulary(ranks_path)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(lines)
        return pa.array(encoder.encode_batch(x.as_py() for x in texts), type=pa.binary())

    return ids(text)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that the token ids of a binary column stand for."""
    lines = _vocabulary(ranks_path)

    @F.arrow_udf("binary")
    def content(column: pa.Array) -> pa.Array:
        encoder = _encoder(lines)
        return pa.array([encoder.decode(x.as_py() or b"") for x in column], type=pa.binary())

    return content(ids)


def encode_and_decode(text: Column, ranks_path: str | None = None) -> Column:
    """A struct of the ids of a string column and the bytes they decode to, from one pass through Python."""
    lines = _vocabulary(ranks_path)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(lines)
        ids = encoder.encode_batch(x.as_py() for x in texts)
        decoded = pa.array((encoder.decode(x) for x in ids), type=pa.binary())
        return pa.StructArray.from_arrays([pa.array(ids, type=pa.binary()), decoded], ["ids", "decoded"])

    return both(text)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids, and ``exact``: whether the ids decode to the document's text."""
    coded = docs.select("doc_id", "text", encode_and_decode(F.col("text"), ranks_path).alias("c"))
    return coded.select(
        "doc_id", (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"), "c.ids",
        (F.col("c.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: doc_id, the number of ids, and digests of both."""
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), ranks_path).alias("c"))
    return coded.select(
        "doc_id", (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256"))
