"""The steps of k-means for numbers on a line, over packed values and for many k at once.

Distinct values are packed into runs: ascending values of one group with their
weights, a few thousand to a row.  On a line each cluster is an interval, so a
round finds its ends in a run by binary search and adds up what lies between,
instead of measuring every value against every centre.  Large groups have many
runs, which all tasks share.

The steps stand in for their general versions in ``shelfwise.operators.kmeans``
and give the same results.  Centres come as tables of ``keys..., k, centre``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import cut_lineage, join_small


def pack(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., x, w``: runs of distinct values ``f`` and their weights, as 64-bit numbers in bytes."""
    keys = list(keys)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                heads = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1))
                x, w = batch["x"].to_numpy("f8"), batch["w"].to_numpy("i8")
                out = batch[keys].iloc[heads]
                yield out.assign(x=[p.tobytes() for p in np.split(x, heads[1:])], w=[p.tobytes() for p in np.split(w, heads[1:])])

    known = values.select(*keys, F.col("f")[0].alias("x"), "w").dropna(subset=keys)
    return known.sortWithinPartitions(*keys, "x").mapInPandas(runs, _schema(values, keys, "x binary, w binary"))


def _schema(df: DataFrame, keys: Sequence[str], others: str) -> T.StructType:
    return T.StructType([df.schema[k] for k in keys] + T.StructType.fromDDL(others).fields)


def _measured(runs: DataFrame, clusters: DataFrame, keys: Sequence[str], numbers: Sequence[Column],
              measure: Callable[..., tuple[np.ndarray, ...]], result: str, most: int) -> DataFrame:
    """``keys..., k`` and the columns that ``measure`` finds for each run and k.

    It is given the run's values and weights, and ``numbers`` of the k's
    clusters in ascending order of the first.  ``most`` bounds the clusters.
    """
    keys = list(keys)
    names = [f"_n{i}" for i in range(len(numbers))]
    listed = F.array_sort(F.collect_list(F.struct("k", *[c.cast("double").alias(n) for c, n in zip(numbers, names)])))
    table = clusters.groupBy(*keys).agg(listed.alias("_all")).select(*keys, *[F.col(f"_all.{n}").alias(n) for n in ["k", *names]])
    schema = _schema(runs, keys, f"k int, {result}")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, at, ks = [], [], []
            for row, (x, w, k, *lists) in enumerate(zip(*[batch[c] for c in ("x", "w", "k", *names)])):
                x, w = np.frombuffer(x, dtype="f8"), np.frombuffer(w, dtype="i8")
                heads = np.flatnonzero(np.diff(k, prepend=k[0] - 1))
                for a, b in zip(heads, np.append(heads[1:], len(k))):
                    found.append(measure(x, w, *[n[a:b] for n in lists]))
                    at += [row] * len(found[-1][0])
                    ks += [k[a]] * len(found[-1][0])
            if found:
                columns = dict(zip(schema.names[len(keys) + 1:], map(np.concatenate, zip(*found))))
                yield batch[keys].iloc[at].reset_index(drop=True).assign(k=np.array(ks, dtype="i4"), **columns)

    # no group has more clusters than there are, so counting each as a row never takes the table for too small
    return join_small(runs, table, keys, rows=most).mapInPandas(rows, schema)


def intervals(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centres that are nearest to some of the ascending ``x``, and where their members start; the lower one on ties."""
    low, high = centres[:-1], centres[1:]

    def lower(at: np.ndarray) -> np.ndarray:
        value = x[np.clip(at, 0, len(x) - 1)]
        return (value - low) ** 2 <= (value - high) ** 2

    # distances decide about the values beside the middle, which is rounded
    middle = np.searchsorted(x, (low + high) / 2)
    before = (middle == 0) | lower(middle - 1)
    ends = middle - ~before + (before & (middle < len(x)) & lower(middle))
    starts = np.append(0, ends)
    used = np.flatnonzero(np.diff(starts, append=len(x)) > 0)
    return used, starts[used]


def seeds(runs: DataFrame, keys: Sequence[str], max_k: int) -> DataFrame:
    """``keys..., seed_no, centre``: farthest-first seeds, up to ``max_k`` per group."""
    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keys].assign(x=[np.frombuffer(x, dtype="f8", count=1)[0] for x in batch["x"]])

    def farthest(x: np.ndarray, w: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = ((x - known[:, None]) ** 2).min(axis=0)
        at = [near.argmax()]
        return x[at], near[at]

    keys = list(keys)
    first = runs.mapInPandas(least, _schema(runs, keys, "x double")).groupBy(*keys).agg(F.min("x").alias("x"))
    # each step reads all seeds before it, so their plans would double if they were kept
    found = cut_lineage(first.withColumn("seed_no", F.lit(0)))
    groups = found.count()
    for seed_no in range(1, max_k):
        far = _measured(runs, found.withColumn("k", F.lit(0)), keys, [F.col("x")], farthest, "x double, far double", groups * seed_no)
        best = far.groupBy(*keys).agg(F.max(F.struct("far", (-F.col("x")).alias("x"))).alias("_b")).where("_b.far > 0")
        found = found.unionByName(cut_lineage(best.select(*keys, (-F.col("_b.x")).alias("x"), F.lit(seed_no).alias("seed_no"))))
    return found.select(*keys, "seed_no", F.array("x").alias("centre"))


def one_round(runs: DataFrame, centres: DataFrame, keys: Sequence[str], dims: int, groups: int, width: int) -> DataFrame:
    """One Lloyd round for ``keys``, the last of which is ``k``."""
    def members(x: np.ndarray, w: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, ...]:
        used, starts = intervals(x, centres)
        return (centres[used], np.add.reduceat(w, starts), np.add.reduceat(w * x, starts),
                x[starts], x[np.append(starts[1:], len(x)) - 1])

    found = _measured(runs, centres, keys[:-1], [F.col("centre")[0]], members,
                      "used double, weight long, total double, low double, high double", groups * width)
    sums = found.groupBy(*keys, "used").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total"),
                                            F.min("low").alias("low"), F.max("high").alias("high"))
    mean = F.col("total") / F.col("weight")
    return sums.select(*keys, F.array("used").alias("used"), F.array(mean).alias("centre"), "weight",
                       F.array("low").alias("fmin"), F.array("high").alias("fmax"), (mean != F.col("used")).alias("moved"))


def scores(runs: DataFrame, clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``clusters`` of ``keys..., k`` with ``wss`` and ``sil_sum``."""
    def spread(x: np.ndarray, w: np.ndarray, used: np.ndarray, means: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        own, starts = intervals(x, used)
        gaps = (x - np.repeat(means[own], np.diff(starts, append=len(x)))) ** 2
        return numbers[own].astype("i4"), np.add.reduceat(gaps * w, starts)

    def silhouettes(x: np.ndarray, w: np.ndarray, used: np.ndarray, means: np.ndarray, numbers: np.ndarray,
                    weights: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, ...]:
        own, starts = intervals(x, used)
        at = np.repeat(own, np.diff(starts, append=len(x))), np.arange(len(x))
        apart = (x - means[:, None]) ** 2 + shares[:, None]
        # a lone member counts 0, as does a lone cluster
        inner = apart[at] * (weights / np.maximum(weights - 1, 1))[at[0]]
        apart[at] = np.inf
        outer = apart.min(axis=0)
        most = np.maximum(inner, outer)
        counts = (weights[at[0]] > 1) & np.isfinite(outer) & (most > 0)
        score = np.divide(outer - inner, most, out=np.zeros(len(x)), where=counts)
        return numbers[own].astype("i4"), np.add.reduceat(score * w, starts)

    by = [*keys, "k", "cluster"]
    most = clusters.count()
    numbers = [F.col("used")[0], F.col("centre")[0], F.col("cluster")]
    wss = _measured(runs, clusters, keys, numbers, spread, "cluster int, wss double", most).groupBy(*by).agg(F.sum("wss").alias("wss"))
    spreads = cut_lineage(clusters.join(wss, by))
    numbers += [F.col("weight"), F.col("wss") / F.col("weight")]
    sums = _measured(runs, spreads, keys, numbers, silhouettes, "cluster int, sil_sum double", most)
    return cut_lineage(spreads.join(sums.groupBy(*by).agg(F.sum("sil_sum").alias("sil_sum")), by))
