"""The tree of common beginnings of conversations, built from z-fast tries.

A beginning is known by a 64-bit hash of its turns.  Each task keeps a compacted
trie of the conversations it reads: an edge holds all turns up to the next fork
or end, and stands in a hash table under the beginning whose length is the number
in the edge's range that most powers of two divide.  Where a conversation leaves
the trie is found by looking up beginnings of such lengths, as many as its length
has bits; there the edge is cut and the rest added.  Full tries are expanded to
one row per node, and Spark adds up the rows of all tasks, so a beginning that
most conversations share reaches it as one row per trie.

Turns are ordered by number, null first, and equal numbers by a hash of the turn;
a null role or text is an empty one.  Rows without ``conv_id`` are left out.
Without conversations there is no tree.  The turns of one conversation, 20 bytes
each, are held in memory together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B
from shelfwise.llm.words import powers

HELD_TURNS = 2_000_000
NODE = "node long, parent long, depth int, size long, n long, least long, extra long"


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that most powers of two divide."""
    return high >> (k := (low ^ high).bit_length() - 1) << k


class Edge:
    """Turns ``low + 1`` to ``high`` of a path, and what conversations that end there add up to."""

    __slots__ = ("path", "sizes", "low", "high", "parent", "forks", "n", "extra", "least")

    def __init__(self, path, sizes, low: int, high: int, parent: Edge | None):
        self.path, self.sizes, self.low, self.high, self.parent = path, sizes, low, high, parent
        self.forks: dict[int, Edge] = {}
        self.n = self.extra = 0
        self.least = B.NULL_ID

    def handle(self) -> int:
        return self.path[fattest(self.low, self.high)]


class Trie:
    """A compacted trie over paths, which are lists of the hashes of a conversation's beginnings."""

    def __init__(self, path: list[int], sizes: list[int]):
        self.root = Edge(path, sizes, 0, 0, None)
        self.edges = [self.root]
        self.by_handle: dict[int, Edge] = {}

    def _exit(self, path: list[int]) -> tuple[Edge, int]:
        """The edge in which a path leaves the trie, and how many turns they share."""
        low, high, edge = 0, len(path) - 1, self.root
        while low < high:
            at = fattest(low, high)
            found = self.by_handle.get(path[at])
            if found is None:
                high = at - 1
            elif found.high < len(path) and found.path[found.high] == path[found.high]:
                edge, low = found, found.high
                high = max(high, low)
            else:
                return found, self._common(found, path, at)
        if edge.high + 1 < len(path) and (fork := edge.forks.get(path[edge.high + 1])):
            return fork, self._common(fork, path, edge.high + 1)
        return edge, edge.high

    @staticmethod
    def _common(edge: Edge, path: list[int], low: int) -> int:
        """The last turn, from ``low`` on, up to which an edge and a path agree."""
        high = min(edge.high, len(path) - 1)
        while low < high:
            mid = (low + high + 1) // 2
            low, high = (mid, high) if edge.path[mid] == path[mid] else (low, mid - 1)
        return low

    def _add(self, path, sizes, low: int, high: int, parent: Edge) -> Edge:
        edge = Edge(path, sizes, low, high, parent)
        parent.forks[path[low + 1]] = edge
        self.by_handle[edge.handle()] = edge
        self.edges.append(edge)
        return edge

    def insert(self, path: list[int], sizes: list[int], n: int, extra: int, conv: int) -> None:
        edge, shared = self._exit(path)
        if shared < edge.high:
            del self.by_handle[edge.handle()]
            upper = self._add(edge.path, edge.sizes, edge.low, shared, edge.parent)
            edge.low, edge.parent = shared, upper
            upper.forks[edge.path[shared + 1]] = edge
            self.by_handle[edge.handle()] = edge
            edge = upper
        if shared + 1 < len(path):
            edge = self._add(path, sizes, shared, len(path) - 1, edge)
        edge.n += n
        edge.extra += extra
        edge.least = min(edge.least, conv)

    def nodes(self) -> pd.DataFrame:
        """One row per turn of every edge; each adds up all conversations below it."""
        self.edges.sort(key=lambda e: -e.high)
        for edge in self.edges[:-1]:
            edge.parent.n += edge.n
            edge.parent.extra += edge.extra
            edge.parent.least = min(edge.parent.least, edge.least)
        out = [(self.root.path[0], 0, 0, 0, self.root.n, self.root.least, self.root.extra)]
        for e in self.edges[:-1]:
            out.extend((e.path[d], e.path[d - 1], d, e.sizes[d - 1], e.n, e.least, e.extra) for d in range(e.low + 1, e.high + 1))
        return pd.DataFrame(out, columns=[c.split()[0] for c in NODE.split(", ")])


def beginnings(turns: pd.Series) -> Iterator[list[int]]:
    """For each list of turn hashes, the hashes of its beginnings, from the empty one on."""
    lengths = turns.map(len).to_numpy("i8")
    flat = np.concatenate([*turns, np.empty(0, dtype="i8")]).astype("i8").view("u8")
    up, down = powers(1 << len(flat).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(flat * up[:len(flat)])]
    for first, n in zip(np.cumsum(lengths) - lengths, lengths):
        own = (sums[first:first + n + 1] - sums[first]) * down[first]
        yield B.mixed(own + np.arange(1, n + 2, dtype="u8") * B.MIX).view("i8").tolist()


def node_totals(paths: DataFrame) -> DataFrame:
    """Nodes of the tree of ``conv, turns, sizes, n, extra``: sums over the conversations that pass, and the least id."""
    def insert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, held = None, 0
        for batch in batches:
            for path, row in zip(beginnings(batch["turns"]), batch.itertuples()):
                sizes = row.sizes.tolist()
                trie = trie or Trie(path, sizes)
                trie.insert(path, sizes, row.n, row.extra, row.conv)
                held += len(path)
                if held > HELD_TURNS:
                    yield trie.nodes()
                    trie, held = None, 0
        if trie:
            yield trie.nodes()

    same = [F.first(c).alias(c) for c in ("parent", "depth", "size")]
    return paths.select("conv", "turns", "sizes", "n", "extra").mapInPandas(insert, NODE).groupBy("node").agg(
        *same, F.sum("n").alias("n"), F.min("least").alias("least"), F.sum("extra").alias("extra"))


def end_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids of the conversations that end at each node, in order.

    Ids are read in order and never held together.
    """
    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": [path[-1] for path in beginnings(batch["turns"])], "conv": batch["conv"]})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            out = []
            nodes, convs = batch["node"].to_numpy(), batch["conv"].tolist()
            cuts = np.flatnonzero(np.diff(nodes, prepend=~nodes[:1], append=~nodes[-1:])).tolist()
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids = ",".join(map(str, convs[a:b])).encode()
                if state is not None and nodes[a] == node:
                    state.update(b"," + ids)
                    continue
                if state is not None:
                    out.append((node, state.hexdigest()))
                node, state = int(nodes[a]), hashlib.sha256(ids)
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    ends = paths.select("conv", "turns").mapInPandas(last, "node long, conv long")
    return (ends.repartition("node").sortWithinPartitions("node", "conv").mapInPandas(digest, "node long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations ``conv_id, turn, role, text``.

    ``conv_id`` is the smallest id of those that start with it (``n_convs``),
    ``parent_conv_id`` that of the beginning without its last turn.  The sum of
    ``(n_convs - 1)`` times the last text's length, over all beginnings from this
    one on, is what storing it once saves.  ``ids`` may name further conversations
    without turns.

    Every beginning belongs to its smallest conversation, which thus owns the end
    of its path.  Sums over a subtree are sums over own ends, added to all nodes
    above them by a second pass through the tries, so deep trees take no more passes.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct("turn", F.xxhash64(text("role"), text("text")).alias("hash"), F.char_length(text("text")).alias("size"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), turn.alias("t"))
    if ids is not None:
        known = known.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")),
                                  allowMissingColumns=True)
    paths = B.stored(known.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv", F.col("t.hash").alias("turns"), F.col("t.size").alias("sizes")), "paths")
    nodes = B.stored(node_totals(paths.withColumns({"n": F.lit(1), "extra": F.lit(0)})).drop("extra"), "nodes")
    forks = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    below = Window.partitionBy("least").orderBy(F.desc("depth"))
    own = B.stored(nodes.join(forks, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).select(
        "*", F.sum((F.col("n") - 1) * F.col("size")).over(below).alias("saved"),
        (F.first("n_children").over(below) == 0).cast("long").alias("leaf"),
        (F.lead("depth").over(below).isNull()).alias("top")), "own")
    tops = own.where("top").select(F.col("least").alias("conv"), "depth", "parent", "saved", "leaf")
    above = (paths.join(tops.where("depth > 0"), "conv")
             .select("conv", F.slice("turns", F.lit(1), F.col("depth") - 1).alias("turns"),
                     F.slice("sizes", F.lit(1), F.col("depth") - 1).alias("sizes"), F.col("leaf").alias("n"), F.col("saved").alias("extra")))
    added = node_totals(above).select("node", F.col("n").alias("leaves_below"), F.col("extra").alias("saved_below"))
    owners = nodes.select(F.col("node").alias("parent"), F.col("least").alias("owner"))
    parents = tops.where("depth > 0").join(owners, "parent").select(F.col("conv").alias("least"), "depth", "owner")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (own.join(added, "node", "left").join(end_digests(paths), "node", "left").join(parents, ["least", "depth"], "left")
            .select(F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                    F.when(F.col("depth") > 0, F.coalesce("owner", "least")).alias("parent_conv_id"),
                    F.col("n").alias("n_convs"), "n_children", (F.col("leaf") + zero("leaves_below")).alias("n_leaves"),
                    (F.col("saved") + zero("saved_below")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
