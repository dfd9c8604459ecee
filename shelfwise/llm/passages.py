"""Removing passages that an earlier document already holds, with prefix-partitioned suffix trees.

Suffixes start at anchors: in every window of words, the place whose next words
have the least hash.  They are dealt into groups by their prefixes, as short as
possible: a prefix that too many suffixes share is lengthened by the next word, and
in the end by the whole window, so that every group fits in memory.  A group's
suffixes, and what precedes them, are sorted into trees.  Internal nodes that are
together as deep as a window are the repeats; adjoining ones in a text make up its
maximal repeats.  Words are compared by 64-bit hashes.

Documents are compared by id, null last; windows never cross documents.  Rows
that share an id, or have none, are not compared with each other, and each loses
only what its own text repeats.  Null texts and texts without words lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B

WINDOW = 13
# Hash classes in which prefixes of each length are counted.
CLASSES = 16_384
# Windows that one group may hold.
GROUP_WINDOWS = 1_000_000
# Windows of a block that are looked at together: working arrays are several times as large.
PART_WINDOWS = 100_000
# Bits of a hash that choose among the groups of a class; the lower ones choose the class.
PART_SHIFT = np.uint64(40)


class Groups(NamedTuple):
    """Where windows go: by prefix length and class, the first group and the number of groups (0: use a longer prefix).

    ``rest`` is the same for windows that only all their words tell apart; ``total`` is the number of groups.
    """

    first: np.ndarray
    parts: np.ndarray
    rest: tuple[int, int]
    total: int


def anchor_words(window: int) -> int:
    """Words that follow an anchor in every window: the longest prefix that can choose a group."""
    return max(window // 4, 1)


def anchored(hashes: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The anchor of each window that starts at ``at``, and hashes of the anchor's first words, by length.

    The anchor is the place in the window whose next words have the least hash, so
    equal windows have it at the same word and neighbouring windows mostly share it.
    """
    prefixes = [B.run_hashes(hashes, length) for length in range(1, anchor_words(window) + 1)]
    anchor, least = at.copy(), prefixes[-1][at]
    for step in range(1, window - anchor_words(window) + 1):
        other = prefixes[-1][at + step]
        lower = other < least
        anchor[lower] = at[lower] + step
        least = np.minimum(least, other)
    return anchor, [p[anchor] for p in prefixes]


def anchored_parts(hashes: np.ndarray, at: np.ndarray, window: int,
                   most: int = PART_WINDOWS) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """``anchored`` for up to ``most`` of the ascending ``at`` after another, each time with their slice."""
    for k in range(0, len(at), most):
        part = at[k:k + most]
        anchor, prefixes = anchored(hashes[part[0]:part[-1] + window], part - part[0], window)
        yield slice(k, k + most), anchor + part[0], prefixes


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends in its bytes."""
    codes = np.frombuffer(data, dtype="u1")
    gap = (codes == 32) | (codes - np.uint8(9) < 5)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True)).astype("i4" if len(data) < 1 << 31 else "i8")
    return edges[::2], edges[1::2]


def prefix_groups(texts: DataFrame, window: int = WINDOW, most: int = GROUP_WINDOWS) -> Groups:
    """Deal the suffixes at anchors into groups by the shortest prefix that few enough of them share."""
    lengths = anchor_words(window)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((lengths, CLASSES), dtype="i8")
        for _, raws in B.blocks(batches):
            hashes, sizes = B.word_hashes(raws)
            at = B.inside(sizes, window)
            for _, _, prefixes in anchored_parts(hashes, at, window):
                for row, prefix in zip(total, prefixes):
                    row += np.bincount((prefix % np.uint64(CLASSES)).astype("i8"), minlength=CLASSES)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"kind": seen, "n": total.ravel()[seen]})

    rows = texts.mapInPandas(tally, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).collect()
    sizes = np.zeros(lengths * CLASSES, dtype="i8")
    for row in rows:
        sizes[row["kind"]] = row["n"]
    sizes = sizes.reshape(lengths, CLASSES)
    windows = int(sizes[0].sum())
    size = min(most, max(windows // B.shuffle_groups(texts), 1000))
    # a class far above the average holds a frequent prefix, which its next word has to split
    fits = sizes <= max(size, 2 * windows // CLASSES)
    left = 1.0
    load = np.zeros(sizes.shape)
    for length in range(lengths):
        load[length] = np.where(fits[length], sizes[length] * left, 0)
        left *= 1 - sizes[length][fits[length]].sum() / max(windows, 1)
    before = np.cumsum(load.ravel()) - load.ravel()
    first = (before // size).astype("i8").reshape(sizes.shape)
    parts = np.where(fits, np.maximum(np.ceil(load / size), 1), 0).astype("i8")
    start = int((first + parts).max())
    rest = max(int(np.ceil(left * windows / size)), 1)
    return Groups(first, parts, (start, rest), start + rest)


def window_groups(groups: Groups, prefixes: list[np.ndarray], nodes: np.ndarray) -> np.ndarray:
    """The group of each window, given hashes of its anchor's prefixes and of all its words."""
    start, parts = groups.rest
    out = start + ((nodes >> PART_SHIFT) % np.uint64(parts)).astype("i8")
    for length in reversed(range(len(prefixes))):
        kind = (prefixes[length] % np.uint64(CLASSES)).astype("i8")
        parts = groups.parts[length][kind]
        part = ((prefixes[length] >> PART_SHIFT) % np.maximum(parts, 1).astype("u8")).astype("i8")
        out = np.where(parts > 0, groups.first[length][kind] + part, out)
    return out


class Tree:
    """A suffix tree as its leaves in order and the depth at which each parts from the one before."""

    def __init__(self, paths: np.ndarray):
        # several words are packed into each key to sort by
        bits = max(int(paths.max(initial=0) + 1).bit_length(), 1)
        keys = []
        for first in range(0, paths.shape[1], 63 // bits):
            key = np.zeros(len(paths), dtype="i8")
            for word in paths.T[first:first + 63 // bits]:
                key = key << bits | (word + 1)
            keys.append(key)
        self.order = np.lexsort(keys[::-1]) if keys else np.arange(len(paths))
        same = paths[self.order[1:]] == paths[self.order[:-1]]
        ends = np.zeros((len(same), 1), dtype=bool)
        self.common = np.concatenate([[-1], np.hstack([same, ends]).argmin(axis=1)])

    def nodes(self, depth: int) -> np.ndarray:
        """For each path, the number of the node that holds its first ``depth`` words."""
        out = np.empty(len(self.order), dtype="i8")
        out[self.order] = np.cumsum(self.common < depth)
        return out


def tree_repeats(codes: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, ids: np.ndarray,
                 window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that also stand in a text with a smaller id: the piece of each, and its start in the piece.

    Pieces are runs of words around an anchor, one after another in ``codes``, where
    equal words have equal numbers.  One
    tree holds what follows the anchors, another what precedes them, read backwards.
    Pieces below one node in each, ``window`` words deep together, repeat each other.
    """
    middle = np.cumsum(sizes) - sizes + anchors

    def paths(step: int, first: int, lengths: np.ndarray, width: int) -> np.ndarray:
        out = np.full((len(sizes), width), -1, dtype="i4")
        for k in range(width):
            has = lengths > k
            out[has, k] = codes[middle[has] + first + step * k]
        return out

    after = Tree(paths(1, 0, sizes - anchors, window))
    before = Tree(paths(-1, -1, anchors, window - anchor_words(window)))
    pieces, starts = [], []
    for back in range(window - anchor_words(window) + 1):
        at = np.flatnonzero((anchors >= back) & (anchors - back <= sizes - window))
        if len(at):
            node = after.nodes(window - back)[at] * (len(sizes) + 1) + before.nodes(back)[at]
            at = at[ids[at] > first_owners(node, ids[at])]
            pieces.append(at)
            starts.append(anchors[at] - back)
    return np.concatenate(pieces), np.concatenate(starts)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, mark, spans``: word runs that windows of documents with smaller ids cover.

    ``mark`` is a hash of the text.  ``spans`` holds 64-bit pairs of first word
    and end.  Texts without such runs have no row.
    """
    texts = B.raw_texts(docs)
    groups = prefix_groups(texts, window)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of words around anchors, by group.  Windows that the same block shows to be repeats are marked at once."""
        for number, (ids, raws) in enumerate(B.blocks(batches)):
            hashes, sizes = B.word_hashes(raws)
            at = B.inside(sizes, window)
            if not len(at):
                continue
            node = B.run_hashes(hashes, window)[at]
            owner = np.repeat(np.arange(len(ids), dtype="i4"), sizes)
            offset = np.cumsum(sizes) - sizes
            known = repeats_known(node, owner[at], ids)
            block = TaskContext.get().partitionId() << 24 | number

            def row(group: int, starts: np.ndarray, ids: np.ndarray, **more: bytes) -> pd.DataFrame:
                own = owner[starts]
                heads = np.flatnonzero(np.diff(own, prepend=-1))
                return pd.DataFrame({
                    "group": [group], "block": [block], "owners": [B.pack(own[heads])],
                    "counts": [B.pack(np.diff(heads, append=len(own)))], "starts": [B.pack(starts - offset[own])],
                    "ids": [np.diff(ids if group < 0 else ids[own[heads]], prepend=0).tobytes()],
                    **{k: [v] for k, v in more.items()}})

            # one row of each block lists its texts, and passes the tree by
            listed = row(-1, at[known], ids, marks=B.text_marks(raws).tobytes(), sizes=b"", anchors=b"", words=b"")
            yield listed.assign(group=block % groups.total)
            at, node = at[~known], node[~known]
            anchor, group = np.empty_like(at), np.empty_like(at)
            for part, anchor[part], prefixes in anchored_parts(hashes, at, window):
                group[part] = window_groups(groups, prefixes, node[part])
            heads = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0)
                                   | (np.diff(group, prepend=-1) != 0))
            start, end = at[heads], at[np.append(heads[1:], len(at)) - 1] + window if len(at) else at
            group, anchor = group[heads], anchor[heads] - start
            # a block's arrays are several times as large as its texts, which are read again here
            del hashes, at, node, heads
            data = b" ".join(raws)
            first, last = word_places(data)
            first, last = first[start], last[end - 1]
            order = np.argsort(group, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
                text = b" ".join([data[a:b] for a, b in zip(first[own].tolist(), last[own].tolist())])
                yield row(int(group[own[0]]), start[own], ids, marks=b"", sizes=B.pack(end[own] - start[own]),
                          anchors=B.pack(anchor[own]), words=zstandard.compress(text))

    def subtree(rows: pd.DataFrame) -> pd.DataFrame:
        """The repeats among the pieces of one group, by block."""
        listed = rows["marks"].str.len() > 0
        found = [rows[listed][["block", "ids", "marks", "owners", "counts", "starts"]]]
        rows = rows[~listed]
        if len(rows):
            words = np.concatenate([B.word_hashes([zstandard.decompress(text)])[0] for text in rows["words"]])
            codes = pd.factorize(words)[0].astype("i4")
            counts = [B.unpack(c) for c in rows["counts"]]
            ids = np.concatenate([np.repeat(np.cumsum(np.frombuffer(i, dtype="i8")), c) for i, c in zip(rows["ids"], counts)])
            owners = np.concatenate([np.repeat(B.unpack(o), c) for o, c in zip(rows["owners"], counts)])
            starts, sizes, anchors = (np.concatenate([B.unpack(v) for v in rows[c]]).astype("i8")
                                      for c in ("starts", "sizes", "anchors"))
            piece, start = tree_repeats(codes, sizes, anchors, ids, window)
            order = np.argsort(piece, kind="stable")
            piece, start = piece[order], start[order]
            cuts = np.searchsorted(piece, np.cumsum([c.sum() for c in counts]))
            for block, a, b in zip(rows["block"], np.append(0, cuts[:-1]), cuts):
                if b > a:
                    own = owners[piece[a:b]]
                    heads = np.flatnonzero(np.diff(own.astype("i8"), prepend=-1))
                    found.append(pd.DataFrame({
                        "block": [block], "ids": [b""], "marks": [b""], "owners": [B.pack(own[heads])],
                        "counts": [B.pack(np.diff(heads, append=len(own)))],
                        "starts": [B.pack(starts[piece[a:b]] + start[a:b])]}))
        return pd.concat(found)

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        listed = rows[rows["marks"].str.len() > 0].iloc[0]
        ids, marks = np.cumsum(np.frombuffer(listed["ids"], dtype="i8")), np.frombuffer(listed["marks"], dtype="i8")
        owners = np.concatenate([np.repeat(B.unpack(o), B.unpack(c)) for o, c in zip(rows["owners"], rows["counts"])])
        starts = np.concatenate([B.unpack(s) for s in rows["starts"]])
        order = np.lexsort((starts, owners))
        owners, starts = owners[order].astype("i8"), starts[order]
        heads = np.flatnonzero(np.diff(owners, prepend=-1))
        runs = [B.cover(s, window).tobytes() for s in np.split(starts, heads[1:])] if len(heads) else []
        return pd.DataFrame({"doc": ids[owners[heads]], "mark": marks[owners[heads]], "spans": runs})

    found = (texts.mapInPandas(pieces, "group long, block long, owners binary, counts binary, starts binary, ids binary, "
                                       "marks binary, sizes binary, anchors binary, words binary")
             .groupBy("group").applyInPandas(subtree, "block long, ids binary, marks binary, owners binary, counts binary, "
                                                      "starts binary"))
    by_block = found.groupBy("block").applyInPandas(spans, "doc long, mark long, spans binary")
    return by_block.groupBy("doc", "mark").agg(F.array_distinct(F.collect_list("spans")).alias("spans"))


def repeats_known(nodes: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its node with one of a text with a smaller id; looks at an eighth of the nodes at a time."""
    out = np.zeros(len(nodes), dtype=bool)
    eighth = (nodes >> np.uint64(61)).astype("u1")
    for k in range(8):
        at = np.flatnonzero(eighth == k)
        if len(at):
            own = ids[owners[at]]
            out[at] = own > first_owners(nodes[at], own)
    return out


def first_owners(nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest document id below its node."""
    order = np.argsort(nodes, kind="stable")
    heads = np.flatnonzero(np.diff(nodes[order], prepend=~nodes[order[:1]]))
    least = np.minimum.reduceat(ids[order], heads)
    out = np.empty_like(ids)
    out[order] = np.repeat(least, np.diff(heads, append=len(order)))
    return out


def remove_repeats(docs: DataFrame, window: int = WINDOW, rewrite_all: bool = True) -> DataFrame:
    """``docs`` with the kept words of each text, joined by blanks, and ``n_words`` and ``n_removed``.

    Without ``rewrite_all``, texts that lose nothing stay as they are.
    """
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for raw, found in zip(texts, spans):
                words = raw.split()
                n = len(words)
                if found is not None:
                    keep = np.ones(n, dtype=bool)
                    for part in found:
                        for a, b in np.frombuffer(part, dtype="i8").reshape(-1, 2).tolist():
                            keep[a:b] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                left = b" ".join(words) if rewrite_all or len(words) < n else raw
                rows.append((left.decode("utf-8"), n, n - len(words)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    keep = F.pandas_udf(kept, "text string, n_words long, n_removed long")
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    spans = repeated_spans(docs, window).withColumnsRenamed({"doc": "_doc", "mark": "_mark", "spans": "_spans"})
    joined = docs.withColumn("_doc", B.doc_key()).withColumn("_mark", F.xxhash64(raw)).join(spans, ["_doc", "_mark"], "left")
    return (joined.select(*others, keep(raw, F.col("_spans")).alias("_kept"))
            .select(*others, "_kept.text", "_kept.n_words", "_kept.n_removed"))
