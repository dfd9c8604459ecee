"""Byte-pair encoding and decoding of whole texts.

A short word is held as an array of parts with the merge rank of every two
neighbours.  The lowest rank is looked up, its boundary deleted and the ranks
beside it refreshed, until no neighbours merge.  Words of equal length are
handled together, one array row each.  Words beyond ``SHORT`` bytes keep their
ranks in a heap instead, as repeated scans would take quadratic time.

A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.pieces import PieceEncoder, in_batches

# How byte-level vocabularies of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT = 48
# Fewer than other encoders keep, as the vocabulary itself is held in tables here.
KNOWN_PIECES = 200_000
NEVER = np.int32(2**31 - 1)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others get the characters
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        of_char = byte_characters()
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: bytes(of_char[c] for c in token) for token, i in vocabulary.items()}
        self.tokens |= {i: content.encode() for content, i in self.specials.items()}
        of_bytes = {token: i for i, token in self.tokens.items()}
        self.byte_ids = np.array([of_bytes[bytes([b])] for b in range(256)], dtype="i4")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, both = (np.array([vocabulary[x] for x in column], dtype="i8")
                             for column in zip(*[(a, b, a + b) for a, b in pairs]))
        keys = left << 32 | right
        self.order = np.argsort(keys, kind="stable").astype("i4")
        self.keys = keys[self.order]
        self.merged = both.astype("i4")
        self.words = regex.compile(WORDS)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")"
                                 ) if self.specials else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbours; ``NEVER`` where they don't merge."""
        keys = left.astype("i8") << 32 | right.astype("i8")
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words that all have the same number of bytes."""
        n, width = len(words), len(words[0])
        parts = self.byte_ids[np.frombuffer(b"".join(words), dtype="u1").reshape(n, width)]
        done = np.full((n, width), -1, dtype="i4")
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(n)
        while rows.size:
            if ranks.shape[1] == 0:
                done[rows, :1] = parts[:, :1]
                break
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(rows.size), at]
            more = best != NEVER
            if not more.all():
                done[rows[~more], :parts.shape[1]] = parts[~more]
                rows, parts, ranks, at, best = rows[more], parts[more], ranks[more], at[more], best[more]
                if not rows.size:
                    break
            each = np.arange(rows.size)
            parts[each, at] = self.merged[best]
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            for side in (at - 1, at):
                inside = (side >= 0) & (side < ranks.shape[1])
                r, s = each[inside], side[inside]
                ranks[r, s] = np.where(parts[r, s + 1] >= 0, self.ranks(parts[r, s], parts[r, s + 1]), NEVER)
        sizes = 4 * np.cumsum((done >= 0).sum(axis=1))
        flat = done[done >= 0].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *sizes[:-1].tolist()], sizes.tolist())]

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one long word, its ranks in a heap and its parts in a linked list."""
        parts = self.byte_ids[np.frombuffer(word, dtype="u1")].tolist()
        n = len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:]))
        heap = [(int(r), i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0:
                    r = int(self.ranks(np.array([parts[a]]), np.array([parts[after[a]]]))[0])
                    if r != NEVER:
                        heapq.heappush(heap, (r, a, parts[a], parts[after[a]]))
        return np.array([p for p in parts if p >= 0], dtype="<u4").tobytes()

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8")
            by_length.setdefault(len(raw), []).append((word, raw))
        out = {}
        for length, group in by_length.items():
            if length > SHORT:
                out.update((word, self.merge_long(raw)) for word, raw in group)
            elif length:
                out.update(zip([word for word, _ in group], self.merge_short([raw for _, raw in group])))
        return out

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each string; special tokens inside a string keep their own id."""
        def words(text: str) -> list[str | int]:
            if self.cut is None or not any(s in text for s in self.specials):
                return self.words.findall(text)
            return [w for k, part in enumerate(self.cut.split(text))
                    for w in ([self.specials[part]] if k % 2 else self.words.findall(part))]
        split = [words(text) for text in texts]
        ids = self.encode_words({w for found in split for w in found if isinstance(w, str)})
        ids |= {i: i.to_bytes(4, "little") for i in self.specials.values()}
        return [b"".join(map(ids.__getitem__, found)) for found in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        raw = b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=4)
def _pairs(spec: str) -> BytePairs:
    return BytePairs(spec)


@lru_cache(maxsize=4)
def _encoder(spec: str) -> PieceEncoder:
    return PieceEncoder(_pairs(spec).encode_all, _pairs(spec).specials, most=KNOWN_PIECES)


def encode(text: Column, spec: str) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers.

    ``spec`` is the JSON text of a byte-level tokenizer.
    """
    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(spec)
        for texts in batches:
            yield pd.Series([x for part in in_batches(texts, 500_000) for x in encoder(part)], dtype="object")
    return ids(F.coalesce(text, F.lit("")))


def round_trip(text: Column, spec: str) -> Column:
    """``ids`` of ``encode`` and the text ``decoded`` from them, in one pass that loads the vocabulary once."""
    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, pairs = _encoder(spec), _pairs(spec)
        for texts in batches:
            ids = [x for part in in_batches(texts, 500_000) for x in encoder(part)]
            yield pd.DataFrame({"ids": ids, "decoded": [pairs.decode(x) for x in ids]}, dtype="object")
    return both(F.coalesce(text, F.lit("")))


def decode(ids: Column, spec: str) -> Column:
    """Text of a column of token ids; null ids give an empty text."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = _pairs(spec)
        for batch in batches:
            yield pd.Series([pairs.decode(x) for x in batch], dtype="object")
    return texts(F.coalesce(ids, F.lit(b"")))
