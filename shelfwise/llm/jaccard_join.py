"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Candidates come from partition-and-enumerate signatures.  Within a band of set
sizes, similar sets differ in a limited number of shingles.  The shingle domain
is cut into sections, and in one of them similar sets differ in at most ``k``
shingles, ``k`` being below ``SECTION``.  Each section is cut into
``k + 1 + SPARE`` parts, so that similar sets agree on more than ``SPARE`` of its
parts whole.  Each set signs every part, or every two parts where sets are small,
and thus shares a signature with each similar set.

A common passage gives unrelated texts a common signature too.  So a signature
carries a sketch of its section, one bit per class of shingles that tells whether
their number is odd.  Sketches differ in no more bits than sections in shingles:
where they differ in more than ``k``, the sets are not tied together.  Tied sets
form clusters; each set travels to its cluster once, and there the similarities
are counted exactly.  Clusters beyond ``BLOCK_SETS`` sets are compared block by
block on several tasks.

Texts with equal sets are one node.  Only links that join up new nodes leave a
task, so their number stays below that of the nodes.  Shingles are known by
64-bit hashes.  Null texts and texts without words have an empty set and link
with nothing.  Rows that share an id and have different texts are nodes of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B
from shelfwise.llm.components import components
from shelfwise.session import join_small

BLOCK_SETS = 2000
SMALL = 4
SPARE = 2
# Differences that call for one more section; the last five bits of a signature hold the number allowed.
SECTION = 24
ALLOWED = np.uint64(31)
SKETCH_BITS = 128
# Texts that are signed together, in bytes.
SIGNED_BYTES = 2_000_000
# Bytes of a signature and of a node's name that are shuffled.  Chance agreements only add candidates.
SIGN_BYTES, NAME_BYTES = 4, 5
NAME = (1 << 8 * NAME_BYTES) - 1
# Sets with one signature whose sketches are compared; more are tied together at once, for the exact count to part.
COMPARED = 20_000


@lru_cache(maxsize=None)
def bands(percent: int, up_to: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last set size of each band, up to the band of ``up_to``."""
    first, last = [1], []
    while True:
        last.append(first[-1] * 10_000 // percent**2)
        if last[-1] >= up_to:
            return np.array(first), np.array(last)
        first.append(last[-1] + 1)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, given its distinct shingle hashes; each with the two words of its section's sketch."""
    size = len(shingles)
    _, last = bands(percent, 1 << max(size - 1, 1).bit_length() + 1)
    own = int(np.searchsorted(last, size))
    content = B.mixed(shingles)
    out = []
    # sets near the upper end of their band may be similar to sets of the next
    for band in (own, own + 1) if 100 * size > percent * last[own] else (own,):
        k = 2 * int(last[band]) * (100 - percent) // (100 + percent)
        sections = k // SECTION + 1
        k //= sections
        shape = sections, k + 1 + SPARE
        cells = shape[0] * shape[1]
        cell = (B.mixed(shingles + np.uint64(band)) % np.uint64(cells)).astype("i8")
        # sums of 32-bit halves are exact in doubles
        low = np.bincount(cell, (content & np.uint64(0xFFFFFFFF)).astype("f8"), cells).astype("u8")
        high = np.bincount(cell, (content >> np.uint64(32)).astype("f8"), cells).astype("u8")
        sums = B.mixed(low + B.mixed(high + np.arange(cells, dtype="u8"))).reshape(shape)
        full = (np.bincount(cell, minlength=cells) > 0).reshape(shape)
        # with at most ``SPARE`` empty parts, a section agrees with any similar one on a part that isn't empty
        empty = (~full).sum(axis=1)
        full[empty > SPARE] = True
        bit = cell // shape[1] * SKETCH_BITS + (content % np.uint64(SKETCH_BITS)).astype("i8")
        odd = np.bincount(bit, minlength=sections * SKETCH_BITS) % 2
        sketch = np.packbits(odd.astype("u1")).view("u8").reshape(sections, 2)
        if k <= SMALL:
            a, b = np.triu_indices(shape[1], 1)
            signs = B.mixed(sums[0, a] * B.MIX + sums[0, b])[full[0, a] | full[0, b]]
            section = np.zeros(len(signs), dtype="i8")
        else:
            # the first parts are spare themselves where none or few are empty
            for part in range(SPARE):
                full[:, part] &= empty + part >= SPARE
            signs, section = sums[full], np.nonzero(full)[0]
        signs = B.mixed(signs + np.uint64(band)) & ~ALLOWED | np.uint64(k)
        out.append(np.column_stack([signs, sketch[section]]))
    return np.concatenate(out)


def near(sketches: np.ndarray, other: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """Whether sketches differ in at most ``most`` bits."""
    return np.bitwise_count(sketches ^ other).sum(axis=1) <= most


def ties_within(sketches: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Pairs of near sketches that connect all those which near ones connect, each new one reached once."""
    left, reached = np.arange(len(sketches)), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        i = reached.pop()
        hit = near(sketches[left], sketches[i], most)
        found = left[hit].tolist()
        yield from ((i, j) for j in found)
        reached += found
        left = left[~hit]


def tied(entries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pairs of nodes with a common signature and near sketches, as many as it takes to connect them."""
    order = np.argsort(entries[:, 0], kind="stable")
    signs, sketches, nodes = entries[order, 0], entries[order, 1:], nodes[order]
    heads = np.flatnonzero(np.diff(signs, prepend=~signs[:1]))
    sizes = np.diff(heads, append=len(signs))
    first = np.repeat(heads, sizes)
    to_first = near(sketches, sketches[first], signs & ALLOWED) | np.repeat(sizes > COMPARED, sizes)
    pairs = [np.stack([nodes, nodes[first]], axis=1)[to_first]]
    for k in np.flatnonzero(~np.logical_and.reduceat(to_first, heads)).tolist():
        a, b = heads[k], heads[k] + sizes[k]
        found = list(ties_within(sketches[a:b], int(signs[a] & ALLOWED)))
        if found:
            pairs.append(nodes[a:b][np.array(found)])
    links = np.sort(np.concatenate(pairs), axis=1)
    return np.unique(links[links[:, 0] != links[:, 1]], axis=0)


def shingle_sets(texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """Distinct hashes of ``length``-word shingles of each text, A-Z in lower case; shorter texts are one shingle."""
    hashes, sizes = B.word_hashes([raw.lower() for raw in texts])
    for words in np.split(hashes, np.cumsum(sizes)[:-1]):
        yield np.unique(B.run_hashes(words, min(length, len(words)))) if len(words) else words


def node_of(shingles: np.ndarray) -> int:
    """A 63-bit name for a set."""
    return int(B.mixed(B.mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0] >> np.uint64(1))


def packed(entries: np.ndarray, names: np.ndarray) -> bytes:
    """Signatures, sketches and names of nodes; in order, as the first bytes of sorted signatures compress well."""
    order = np.argsort(entries[:, 0] & np.uint64(256**SIGN_BYTES - 1))
    return (B.low_bytes(entries[order, 0], SIGN_BYTES) + B.low_bytes(names[order], NAME_BYTES)
            + entries[order, 1:].tobytes())


def unpacked(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(raw) // (SIGN_BYTES + NAME_BYTES + SKETCH_BITS // 8)
    a, b = n * SIGN_BYTES, n * (SIGN_BYTES + NAME_BYTES)
    sketches = np.frombuffer(raw, dtype="u8", offset=b).reshape(n, -1) if n else np.empty((0, SKETCH_BITS // 64), "u8")
    return np.column_stack([B.from_low_bytes(raw[:a], SIGN_BYTES), sketches]), B.from_low_bytes(raw[a:b], NAME_BYTES).view("i8")


def candidates(docs: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``doc, size, node`` of every row, and links ``a, b`` that tie together nodes which may be similar.

    Links name nodes by the bits of ``NAME`` only.
    """
    groups = B.shuffle_groups(docs)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (ids, texts) in enumerate(B.blocks(batches, SIGNED_BYTES)):
            sets = list(shingle_sets(texts, length))
            sizes = np.array([len(s) for s in sets])
            nodes = np.array([node_of(s) if len(s) else -1 for s in sets], dtype="i8")
            yield pd.DataFrame({"group": [int(ids[0] + number) % groups], "docs": [ids.tobytes()],
                                "nodes": [nodes.tobytes()], "counts": [B.pack(sizes)], "signs": [None]})
            once = [i for i in np.unique(nodes, return_index=True)[1].tolist() if nodes[i] >= 0]
            if not once:
                continue
            signed = [signatures(sets[i], percent) for i in once]
            names = np.repeat(nodes[once], [len(s) for s in signed])
            signs = np.concatenate(signed)
            del sets, signed
            group = (B.mixed(signs[:, 0]) % np.uint64(groups)).astype("i8")
            order = np.argsort(group, kind="stable")
            heads = np.flatnonzero(np.diff(group[order], prepend=-1))
            yield pd.DataFrame({"group": group[order[heads]], "docs": None, "nodes": None, "counts": None,
                                "signs": [packed(signs[at], names[at]) for at in np.split(order, heads[1:])]})

    def tie(rows: pd.DataFrame) -> pd.DataFrame:
        """Ties of nodes with a common signature; rows about documents pass through."""
        about = rows["signs"].isna()
        out = [pd.DataFrame({"a": np.frombuffer(r.docs, dtype="i8"), "b": np.frombuffer(r.nodes, dtype="i8"),
                             "size": B.unpack(r.counts).astype("i8")}) for r in rows[about].itertuples()]
        if not about.all():
            entries, names = zip(*map(unpacked, rows["signs"][~about]))
            links = tied(np.concatenate(entries), np.concatenate(names))
            out.append(pd.DataFrame({"a": links[:, 0], "b": links[:, 1], "size": -1}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "size": []}, dtype="i8")

    found = B.stored(B.raw_texts(docs).mapInPandas(
        sign, "group long, docs binary, nodes binary, counts binary, signs binary")
        .groupBy("group").applyInPandas(tie, "a long, b long, size long"), "signatures")
    rows = found.where("size >= 0").select(F.col("a").alias("doc"), "size", F.col("b").alias("node"))
    return rows, found.where("size < 0").select("a", "b")


def links_between(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: bool) -> Iterator[tuple[int, int]]:
    """Links of two lists of sets that join up parts not yet joined; each pair once if the lists are the same."""
    sizes = np.array([len(s) for s in right])
    flat = np.concatenate(right)
    owner = np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(flat, kind="stable")
    shingles, owner = flat[order], owner[order]
    root = np.arange(len(left) + (0 if same else len(right)))
    shift = 0 if same else len(left)
    for i, own in enumerate(left):
        low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        common = np.bincount(np.concatenate([owner[a:b] for a, b in zip(low.tolist(), high.tolist())]),
                             minlength=len(right))
        for j in np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)).tolist():
            a, b = root[i], root[j + shift]
            if a != b:
                root[root == max(a, b)] = min(a, b)
                yield i, j


def similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc, size, component`` for every row of ``doc_id, text``.

    ``size`` counts the distinct shingles; ``component`` is the smallest document
    id that links reach, the row's own included.  Two texts are linked when
    their shared shingles are at least ``percent`` hundredths of all of both.
    """
    rows, ties = candidates(docs, length, percent)
    clusters = components(ties).withColumnRenamed("node", "name")
    sizes = clusters.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    first = rows.where("size > 0").groupBy("node").agg(F.min("doc").alias("doc"))
    named = first.withColumn("name", F.col("node").bitwiseAND(F.lit(NAME)))
    members = B.stored(clusters.join(sizes, "label").join(named, "name").select("doc", "node", "label", "n"), "members")

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(list(batch["raw"]), length))
            right = [len(s) > 0 and node_of(s) == node for s, node in zip(sets, batch["node"])]
            batch["shingles"] = [s.tobytes() for s in sets]
            yield batch[right][["node", "label", "n", "shingles"]]

    texts = join_small(B.raw_texts(docs), members, "doc")
    sets = texts.mapInPandas(with_sets, "node long, label long, n long, shingles binary")
    # every set meets each block of its cluster in one task
    n_blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), n_blocks).cast("int")
    meetings = (sets.withColumn("own", own)
                .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
                .select("node", "label", "shingles", "own", F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high")))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node").sort_values("node")
        sides = [part[part["own"] == block] for block in sorted({key[1], key[2]})]
        arrays = [[np.frombuffer(s, dtype="u8") for s in side["shingles"]] for side in sides]
        if not all(arrays):
            return pd.DataFrame({"a": [], "b": []}, dtype="i8")
        left, right = sides[0]["node"].to_numpy(), sides[-1]["node"].to_numpy()
        found = list(links_between(arrays[0], arrays[-1], percent, len(sides) == 1))
        return pd.DataFrame({"a": [left[i] for i, _ in found], "b": [right[j] for _, j in found]}, dtype="i8")

    linked = components(meetings.groupBy("label", "low", "high").applyInPandas(compare, "a long, b long"))
    labelled = (rows.join(linked, "node", "left")
                .withColumn("label", F.when(F.col("size") > 0, F.coalesce("label", "node"))))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc").alias("component"))
    return (labelled.join(smallest, "label", "left")
            .select("doc", "size", F.coalesce("component", "doc").alias("component")))
