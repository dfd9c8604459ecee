"""Finding passages of benchmark texts in documents, with a prefix-filtered join.

A benchmark text is cut into windows of ``window`` consecutive words; a shorter
one is a window of its own.  The words of a window are ordered by how rare they
are in all documents.  A document that holds the whole window also holds its
rarest word, so windows are joined on that word alone.  Where it stands in the
document and in the window tells where the window would have to start; starts
outside the text are dropped, and the rest are compared word by word.

Words are runs of digits, letters and non-ASCII characters, A-Z in lower case,
and are known by 64-bit hashes.  Null texts and texts without words hold nothing,
and such benchmark texts are found nowhere.  Rows that share an item id are one
item.  Benchmarks of more than ``PART_BYTES`` are joined part by part, so that
no task or driver holds a larger index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B
from shelfwise.llm import words as W

WINDOW = 10
PART_BYTES = 8_000_000
# Letters in lower case; everything in ASCII that is neither letter nor digit becomes a blank.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
FILTER = np.uint64((1 << 20) - 1)


def find_words(texts: list[bytes]) -> W.Words:
    raw = b" ".join([*texts, b""]).translate(LOWER)
    data = np.frombuffer(raw, dtype="u1")
    return W.find_words(data, [len(t) + 1 for t in texts], data == 32)


class Vocabulary:
    """Numbers for the words of a benchmark."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(int(FILTER) + 1, dtype=bool)
        self.seen[self.hashes & FILTER] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words, and their numbers."""
        at = np.flatnonzero(self.seen[hashes & FILTER])
        number = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[number] == hashes[at]
        return at[known], number[known]


class Windows:
    """The windows of one length, each under its rarest word."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray, items: np.ndarray, vocabulary: Vocabulary,
                 rank: np.ndarray):
        self.length = length
        content = words[starts[:, None] + np.arange(length)]
        key = self._key(content)
        order = np.lexsort((items, key))
        heads = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        self.key, self.content = key[order[heads]], content[order[heads]]
        # items that hold a window stand side by side
        self.items, self.first, self.n_items = items[order], heads, np.diff(heads, append=len(order))
        number = np.searchsorted(vocabulary.hashes, self.content)
        offset = np.argmin(rank[number], axis=1)
        places = np.unique(number[np.arange(len(heads)), offset] * length + offset)
        self.offsets = places % length
        self.bounds = np.searchsorted(places // length, np.arange(len(vocabulary.hashes) + 1))

    def _key(self, content: np.ndarray) -> np.ndarray:
        out = content[:, 0].copy()
        for k in range(1, self.length):
            out = out * B.MIX + content[:, k]
        return B.mixed(out)

    def find(self, words: W.Words, ends: np.ndarray, at: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows in a block of texts, and which ones they are."""
        first, n = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        word = np.repeat(at, n)
        place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(word))
        start = word - self.offsets[place]
        text = np.searchsorted(ends, word, side="right")
        start = start[(start >= ends[text] - words.counts[text]) & (start + self.length <= ends[text])]
        content = words.hash[start[:, None] + np.arange(self.length)]
        found = np.minimum(np.searchsorted(self.key, self._key(content)), len(self.key) - 1)
        same = (self.content[found] == content).all(axis=1)
        return start[same], found[same]


def index(texts: list[str], window: int, counted) -> tuple[Vocabulary, list[Windows]] | None:
    """Windows of the texts by length; ``counted`` gives each word of a vocabulary its number in all documents."""
    words = find_words([(t or "").encode() for t in texts])
    if not len(words.hash):
        return None
    vocabulary = Vocabulary(words.hash)
    rank = np.argsort(np.argsort(counted(vocabulary), kind="stable"))
    length = np.minimum(words.counts, window)
    n = np.where(length > 0, words.counts - length + 1, 0)
    item = np.repeat(np.arange(len(texts)), n)
    starts = np.repeat(np.cumsum(words.counts) - words.counts - np.cumsum(n) + n, n) + np.arange(len(item))
    return vocabulary, [Windows(int(k), words.hash, starts[length[item] == k], item[length[item] == k], vocabulary, rank)
                        for k in np.unique(length[length > 0])]


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.hashes), dtype="i8")
        for batch in batches:
            texts = batch["raw"].tolist()
            for part in W.slices(texts):
                total += np.bincount(shared.value.find(find_words(texts[part]).hash)[1], minlength=len(total))
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(len(vocabulary.hashes), dtype="i8")
    rows = (B.raw_texts(docs).select("raw").mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out[rows["word"].to_numpy("i8")] = rows["n"]
    return out


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, starts, ends, items`` for every row of ``doc_id, text``.

    ``starts`` and ``ends`` are runs of words covered by windows of the
    ``item_id, text`` rows of ``benchmark``; ``items`` are the ids, as text and
    in order, of those whose windows occur.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // PART_BYTES + 1
    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(n_parts))
    empty = F.array().cast("array<long>")
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), empty.alias("starts"), empty.alias("ends"),
                        F.array().cast("array<string>").alias("items"))
    for part in range(n_parts):
        rows = items.where(part_of == part).toPandas()
        known = index(rows["text"].tolist(), window, lambda v: count_words(docs, v))
        if part:
            found = B.stored(found, "passages")
        found = found.select("doc_id", "text", _scan(docs, known, rows["item"].tolist()).alias("f")).select(
            "doc_id", "text", "f.*")
    return found.drop("text")


def _scan(docs: DataFrame, known, names: list[str | None]):
    """A column of what a document holds of the index, joined with what it held of earlier parts."""
    shared = docs.sparkSession.sparkContext.broadcast((known, names))

    def scan_block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], dict[int, set]]:
        """Words of each text, and those that windows cover; the items found in each."""
        words = find_words(texts)
        ends = np.cumsum(words.counts)
        covered = np.zeros(len(words.hash) + 1, dtype="i8")
        items: dict[int, set] = {}
        if shared.value[0] is not None:
            vocabulary, lengths = shared.value[0]
            at, number = vocabulary.find(words.hash)
            for windows in lengths:
                start, which = windows.find(words, ends, at, number)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + windows.length, -1)
                text = np.searchsorted(ends, start, side="right")
                for t, w in np.unique(np.stack([text, which], axis=1), axis=0).tolist():
                    first = windows.first[w]
                    items.setdefault(t, set()).update(windows.items[first:first + windows.n_items[w]].tolist())
        return words.counts, np.cumsum(covered[:-1]) > 0, ends, items

    def scan(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        names = shared.value[1]
        for raws, starts, ends, items in batches:
            texts, out = raws.tolist(), []
            for part in W.slices(texts):
                counts, covered, stops, found = scan_block(texts[part])
                for k, n in enumerate(counts.tolist()):
                    i = part.start + k
                    old_items = list(items.iloc[i])
                    if k not in found:
                        out.append((n, starts.iloc[i], ends.iloc[i], old_items))
                        continue
                    own = covered[stops[k] - n:stops[k]]
                    for a, b in zip(starts.iloc[i], ends.iloc[i]):
                        own[a:b] = True
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
                    new = {names[j] for j in found[k] if names[j] is not None}
                    out.append((n, edges[::2], edges[1::2], sorted(new.union(old_items))))
            yield pd.DataFrame(out, columns=["n_words", "starts", "ends", "items"])

    column = F.pandas_udf(scan, "n_words long, starts array<long>, ends array<long>, items array<string>")
    return column(F.coalesce(F.col("text"), F.lit("")).cast("binary"), "starts", "ends", "items")
