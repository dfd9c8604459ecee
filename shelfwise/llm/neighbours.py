"""Approximate nearest neighbours by inner product over a neighbour graph.

The graph is built by NN-descent: every vector keeps its ``DEGREE`` best
neighbours so far, meets the neighbours of its neighbours in a Spark join, and
keeps the better ones, until hardly any link changes.  Vectors that have met at
a common neighbour do not meet there again.  It starts from neighbours within
cells of similar vectors, cut around the mean direction, and within cells drawn
at random, which link vectors that are like no others.  A query searches greedily: it moves on from the
``BEAM`` best vectors found so far to their neighbours, until it has moved on
from all of them.

Inner products become angles by one more coordinate that brings all vectors to
the same length; the returned scores are exact inner products of the original
vectors in double precision.  Vectors that are null, zero or hold null or
non-finite components take no part, nor do vectors of another length than most.
Equal vectors are vectors of their own.  Of rows that share an id, the
least vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B

DEGREE = 32
CELL = 3000
CELL_ROUNDS = 8
# Further planes that may cut a large cell.
FURTHER = 10
# Share of new links below which the graph is finished.
CHANGED = 0.001
BEAM = 160
# Proposed links that a task holds before it drops all but the best of each vector.
HELD_LINKS = 3_000_000
# Vectors are dealt into groups of about this size, and into so many at least.
GROUP_BYTES = 8_000_000
LEAST_GROUPS = 64


def usable(rows: DataFrame) -> DataFrame:
    """``id, vector``, 64-bit floats as bytes, of the vectors that take part."""
    vectors = (rows.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"),
                                                       F.col("embedding").cast("array<double>").alias("v"))
               .where(F.size("v") > 0)
               .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
               .where(F.exists("v", lambda x: x != 0)).groupBy("id").agg(F.min("v").alias("v")))
    usual = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    packed = F.pandas_udf(lambda v: v.map(lambda x: np.asarray(x, dtype="f8").tobytes()), "binary")
    return B.stored(vectors.where(F.size("v") == (usual["n"] if usual else 0)).select("id", packed("v").alias("vector")),
                    "vectors")


def vector_groups(vectors: DataFrame) -> int:
    """Number of groups in which all vectors fit, whatever the number of partitions."""
    size = vectors.agg(F.sum(F.octet_length("vector"))).first()[0] or 0
    return max(LEAST_GROUPS, size // GROUP_BYTES)


def matrix(column: pd.Series, kind: str = "f8") -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=kind).reshape(len(column), -1)


def best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and ranks of the ``most`` highest scores of each owner, ties to the smaller other.

    Each pair counts once, by a row that is not ``fresh`` if it has one.
    """
    order = np.lexsort((-score, fresh, other, owner))
    a, b = owner[order], other[order]
    order = order[(np.diff(a, prepend=~a[:1]) != 0) | (np.diff(b, prepend=~b[:1]) != 0)]
    order = order[np.lexsort((other[order], -score[order], owner[order]))]
    heads = np.flatnonzero(np.diff(owner[order], prepend=~owner[order[:1]]))
    rank = np.arange(len(order)) - np.repeat(heads, np.diff(heads, append=len(order)))
    return order[rank < most], rank[rank < most]


def _best_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[best(*(rows[c].to_numpy() for c in ("id", "other", "score", "fresh")), DEGREE)[0]][
        ["id", "other", "score", "fresh"]]


def _top_links(links: DataFrame, groups: int) -> DataFrame:
    """The ``DEGREE`` best links of each vector, as ``id, other, score, fresh``."""
    return B.stored(links.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("g"))
                    .applyInPandas(_best_rows, "id long, other long, score float, fresh boolean"), "graph")


def neighbour_graph(vectors: DataFrame, seed: int = 5) -> DataFrame:
    """``id, other, score, fresh``: links of each vector to those at the smallest angle."""
    groups = vector_groups(vectors)
    norm = F.pandas_udf(lambda v: pd.Series(np.linalg.norm(matrix(v), axis=1)), "double")
    total, longest = vectors.agg(F.count(F.lit(1)), F.max(norm("vector"))).first()
    bits = max(int(np.ceil(np.log2(max(total, 1) / CELL))), 0)

    def lifted(column: pd.Series) -> np.ndarray:
        """Directions of vectors after one more coordinate has made all equally long."""
        x = matrix(column) / longest
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [lifted(batch["vector"]).sum(axis=0) for batch in batches if len(batch)]
        if own:
            yield pd.DataFrame({"sum": [np.sum(own, axis=0)]})

    centre = sum(np.array(r["sum"]) for r in vectors.mapInPandas(summed, "sum array<double>").collect()) / max(total, 1)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = lifted(batch["vector"])
            sides = np.random.default_rng(seed).standard_normal((CELL_ROUNDS, x.shape[1], bits + FURTHER))
            for k, planes in enumerate([*sides, sides[0][:, :0]]):
                code = ((x - centre) @ planes > 0) @ (1 << np.arange(planes.shape[1]))
                yield pd.DataFrame({"round": k, "code": code % (1 << bits), "further": code >> bits, "id": batch["id"],
                                    "vector": [v.tobytes() for v in x.astype("f4")]})

    def in_cell(rows: pd.DataFrame) -> pd.DataFrame:
        ids, x = rows["id"].to_numpy(), matrix(rows["vector"], "f4")
        k = min(DEGREE, len(ids) - 1)
        out = []
        for a in range(0, len(ids) if k else 0, 1000):
            near = x[a:a + 1000] @ x.T
            near[np.arange(len(near)), np.arange(a, a + len(near))] = -2
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            out.append(pd.DataFrame({"id": np.repeat(ids[a:a + 1000], k), "other": ids[top].ravel(),
                                     "score": np.take_along_axis(near, top, axis=1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "other": [], "score": []})

    dealt = vectors.mapInPandas(cells, "round int, code long, further long, id long, vector binary")
    # a cell that turns out large is cut by as many further planes as it takes on average, up to all
    parts = lambda *cell: dealt.groupBy("round", *cell).agg(F.ceil(F.count(F.lit(1)) / (2 * CELL)).alias("parts"))
    planes = F.least(F.lit(FURTHER), F.ceil(F.log2("parts"))).cast("int")
    dealt = dealt.join(parts("code"), ["round", "code"]).withColumn(
        "further", F.pmod("further", F.pow(F.lit(2), planes).cast("long"))).drop("parts")
    # what is still large, as with many equal vectors or without planes, is dealt out at random
    cell = dealt.join(parts("code", "further"), ["round", "code", "further"]).withColumn(
        "part", F.pmod(F.xxhash64("id", "round"), "parts"))
    links = _top_links(cell.groupBy("round", "code", "further", "part").applyInPandas(in_cell, "id long, other long, score float")
                       .withColumn("fresh", F.lit(True)), groups)

    short = F.pandas_udf(lambda v: pd.Series([x.tobytes() for x in lifted(v).astype("f2")]), "binary")
    directions = vectors.select("id", short("vector").alias("vector"))

    def meet(pivots: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Better neighbours for the vectors that meet at the same one; one of each two has just come there."""
        held = held.sort_values("id")
        ids, worst, x = held["id"].to_numpy(), held["worst"].to_numpy("f4").copy(), matrix(held["vector"], "f2").astype("f4")
        owner, other, score = [np.empty(0, dtype="i8")], [np.empty(0, dtype="i8")], [np.empty(0, dtype="f4")]

        def narrow() -> None:
            found = [np.concatenate(c) for c in (owner, other, score)]
            top, rank = best(*found, np.ones(len(found[0]), dtype=bool), DEGREE)
            for column, values in zip((owner, other, score), found):
                column[:] = [values[top]]
            last = top[rank == DEGREE - 1]
            worst[found[0][last]] = found[2][last]

        n = 0
        for new, known in zip(pivots["new"], pivots["known"]):
            at = np.searchsorted(ids, np.concatenate([new, known]).astype("i8"))
            near = x[at] @ x[at].T
            near[len(new):, len(new):] = -2
            np.fill_diagonal(near, -2)
            i, j = np.nonzero(near > worst[at, None])
            owner.append(at[i])
            other.append(at[j])
            score.append(near[i, j])
            n += len(i)
            if n > HELD_LINKS:
                narrow()
                n = 0
        narrow()
        return pd.DataFrame({"id": ids[owner[0]], "other": ids[other[0]], "score": score[0], "fresh": True})

    while links.where("fresh").count() > CHANGED * DEGREE * total:
        # a vector with free places takes any neighbour
        worst = links.groupBy("id").agg(F.when(F.count(F.lit(1)) < DEGREE, -1.5).otherwise(F.min("score")).alias("worst"))
        # only where someone has just come do others meet
        meetings = B.stored(both_ways(links).select(
            F.col("id").alias("pivot"), "other", "fresh", F.max("fresh").over(Window.partitionBy("id")).alias("_any"),
            F.pmod(F.xxhash64("id"), F.lit(groups)).alias("g")).where("_any"), "meetings")
        pivots = meetings.groupBy("g", "pivot").agg(
            F.collect_list(F.when(F.col("fresh"), F.col("other"))).alias("new"),
            F.collect_list(F.when(~F.col("fresh"), F.col("other"))).alias("known"))
        # each group of meetings gets a vector once
        guests = meetings.select(F.col("g").alias("room"), F.col("other").alias("id")).distinct()
        better = (pivots.groupBy("g").cogroup(guests.join(directions.join(worst, "id"), "id").groupBy("room"))
                  .applyInPandas(meet, "id long, other long, score float, fresh boolean"))
        links = _top_links(links.withColumn("fresh", F.lit(False)).union(better), groups)
    return links


def both_ways(links: DataFrame) -> DataFrame:
    """Links of each vector with its neighbours and with the ``DEGREE`` best that have it as neighbour."""
    back = links.select(F.col("other").alias("id"), F.col("id").alias("other"), "score", "fresh")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    return links.select("id", "other", "fresh").union(
        back.withColumn("r", rank).where(F.col("r") <= DEGREE).select("id", "other", "fresh")).groupBy("id", "other").agg(
        F.max("fresh").alias("fresh"))


def search(vectors: DataFrame, links: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` nearest vectors found for each ``id`` of ``queries``.

    Queries are vectors of the graph and start from their own neighbours.
    """
    groups = vector_groups(vectors)
    group = lambda c: F.pmod(F.xxhash64(c), F.lit(groups))
    graph = B.stored(both_ways(links).groupBy("id").agg(F.collect_list("other").alias("others")), "lists")
    asked = vectors.join(queries, "id").select(F.col("id").alias("query"), F.col("vector").alias("wanted"))
    shards = vectors.withColumn("g", group("id"))

    def scored(key: tuple, requests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Inner products of the queries with the requested vectors of one shard."""
        if not len(requests) or not len(held):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        held = held.sort_values("id")
        ids, x = held["id"].to_numpy(), matrix(held["vector"])
        out = []
        for query, wanted, ask in zip(requests["query"], requests["wanted"], requests["ids"]):
            ask = np.unique(ask)
            at = np.searchsorted(ids, ask)
            score = (x[at] * np.frombuffer(wanted)).sum(axis=1)
            top = np.lexsort((ask, -score))[:BEAM]
            out.append(pd.DataFrame({"query": query, "id": ask[top], "score": score[top]}))
        return pd.concat(out)

    def narrowed(rows: pd.DataFrame) -> pd.DataFrame:
        top, rank = best(*(rows[c].to_numpy() for c in ("query", "id", "score", "fresh")), BEAM)
        return rows.iloc[top][["query", "id", "score", "fresh"]].assign(rank=rank + 1)

    frontier, beam = asked.select("query", F.col("query").alias("id")), None
    while beam is None or not frontier.isEmpty():
        reached = (frontier.join(graph, "id").select("query", F.explode("others").alias("id")).where("query != id")
                   .groupBy("query", group("id").alias("g")).agg(F.collect_set("id").alias("ids")).join(asked, "query"))
        found = (reached.groupBy("g").cogroup(shards.groupBy("g")).applyInPandas(scored, "query long, id long, score double")
                 .withColumn("fresh", F.lit(True)))
        known = found if beam is None else found.union(beam.select("query", "id", "score", F.lit(False)))
        beam = B.stored(known.groupBy(group("query").alias("g"))
                        .applyInPandas(narrowed, "query long, id long, score double, fresh boolean, rank int"), "beam")
        frontier = beam.where("fresh").select("query", "id")
    return beam.where(F.col("rank") <= most).select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def nearest(rows: DataFrame, asked, most: int = 20) -> DataFrame:
    """The ``most`` nearest other vectors of each row of ``vec_id, embedding`` for which ``asked`` holds."""
    vectors = usable(rows)
    queries = vectors.where(asked(F.col("id"))).select("id")
    return search(vectors, neighbour_graph(vectors), queries, most)
