"""Exact, reproducible k-means over many groups at once.

MLlib fits one population per call and its result depends on partitioning.
The jobs here need one clustering per group (a product category, or a
category and a candidate k) and the same answer on any cluster layout, so
k-means is written as DataFrame rounds that run for all groups together:

* input is compressed to distinct feature vectors per group with a weight
  (the number of rows holding that vector), so the work depends on distinct
  values, not on rows, and a hot group costs no more than its distinct values;
* seeds are chosen farthest-first: the lexicographically least vector, then
  repeatedly the vector farthest (squared Euclidean) from its nearest seed,
  the least vector on ties, until k seeds or all distances are 0;
* each Lloyd round joins every vector to its group's centres (one row per
  group, a few plain columns per centre, broadcast after a size check), picks
  the nearest centre (the lexicographically lower one on ties) and aggregates
  exact means; empty clusters vanish and the loop stops when no centre moves;
* the centre table of every fifth round is checkpointed, which keeps plans
  shallow and lets a lost executor cost at most a few rounds.

A large group is spread over all tasks like many small ones: vectors are
never gathered by group, only sums per centre are.

Features are integer-valued doubles in the callers (prices in thousandths,
shopper attributes), so sums are exact and independent of summation order.

Column conventions: ``f`` is ``array<double>`` of length ``dims``; ``w`` is the
row weight (bigint).  Group key columns are passed as ``keys``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import line_runs
from shelfwise.session import cut_lineage, join_small

# Rounds between reliable checkpoints of the iterating centre table.
CHECKPOINT_EVERY = 5


def compress(df: DataFrame, keys: Sequence[str], features: Sequence[Column | str]) -> DataFrame:
    """Distinct feature vectors per group with their row counts.

    Partial aggregation collapses repeats before the shuffle, so a group
    holding a large share of the rows does not overload one task.
    """
    feats = [F.col(c) if isinstance(c, str) else c for c in features]
    names = [f"_f{i}" for i in range(len(feats))]
    counted = (df.select(*keys, *[c.cast("double").alias(n) for c, n in zip(feats, names)])
               .groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("w")))
    return counted.select(*keys, F.array(*names).alias("f"), "w")


def _side_by_side(clusters: DataFrame, keys: Sequence[str], dims: int, width: int,
                  vectors: Sequence[str], numbers: Sequence[str] = ()) -> DataFrame:
    """One row per group with up to ``width`` clusters in ascending order of the
    first of ``vectors``: coordinate i of the j-th cluster's vector ``v`` is in
    column ``_v<j>_<i>`` and its number ``n`` in ``_n<j>``, null where there is none."""
    listed = F.array_sort(F.collect_list(F.struct(*vectors, *numbers))).alias("_all")
    columns = []
    for j in range(width):
        one = F.get("_all", F.lit(j))
        columns += [one[v][i].alias(f"_{v}{j}_{i}") for v in vectors for i in range(dims)]
        columns += [one[n].alias(f"_{n}{j}") for n in numbers]
    return clusters.groupBy(*keys).agg(listed).select(*keys, *columns)


def _distance(centre: Sequence[str]) -> str:
    """SQL text of the squared distance from a point to the centre in the named columns."""
    return " + ".join(f"(_x{i} - {c}) * (_x{i} - {c})" for i, c in enumerate(centre))


def _beside(df: DataFrame, groups_table: DataFrame, keys: Sequence[str], dims: int, rows: int | None = None) -> DataFrame:
    """Each vector, its coordinates in ``_x<i>``, beside the one row of its group."""
    points = df.withColumns({f"_x{i}": F.col("f")[i] for i in range(dims)})
    return join_small(points, groups_table, keys, rows=rows)


def _coordinates(vector: str, j: int, dims: int) -> list[str]:
    return [f"_{vector}{j}_{i}" for i in range(dims)]


def _least(terms: Sequence[str]) -> str:
    """SQL text of the least non-null term, also for a single one."""
    return f"least({', '.join(terms)}, CAST(NULL AS DOUBLE))"


def _with_nearest(df: DataFrame, vector: str, dims: int, width: int) -> DataFrame:
    """Adds ``_near``, the distance to the nearest centre, and ``_at``, its position."""
    gaps = [f"_gap{j}" for j in range(width)]
    measured = df.withColumns({g: F.expr(_distance(_coordinates(vector, j, dims))) for j, g in enumerate(gaps)})
    first = " ".join(f"WHEN {g} = _near THEN {j}" for j, g in enumerate(gaps))
    return (measured.withColumn("_near", F.expr(_least(gaps)))
            .withColumn("_at", F.expr(f"CASE {first} END")).drop(*gaps))


def _own(columns: Sequence[str]) -> Column:
    """Of one column per position, the one at the row's own position ``_at``."""
    return F.expr("CASE _at " + " ".join(f"WHEN {j} THEN {c}" for j, c in enumerate(columns)) + " END")


def _own_vector(vector: str, dims: int, width: int) -> list[Column]:
    return [_own([f"_{vector}{j}_{i}" for j in range(width)]) for i in range(dims)]


def seed_farthest_first(values: DataFrame, keys: Sequence[str], dims: int, max_k: int) -> DataFrame:
    """Farthest-first seeds, up to ``max_k`` per group.

    Returns ``keys..., seed_no, centre``.  Seeds are a prefix sequence: the
    first k seeds of a group are its seeds for any smaller k.
    """
    keys = list(keys)
    seeds = values.groupBy(*keys).agg(F.min("f").alias("_next")).selectExpr(
        *keys, *[f"_next[{i}] AS {c}" for i, c in enumerate(_coordinates("seed", 0, dims))]).persist()
    groups = seeds.count()
    for seed_no in range(1, max_k):
        known = [_distance(_coordinates("seed", j, dims)) for j in range(seed_no)]
        # the seeds so far are the same on all rows of a group, so grouping by them carries them on
        far = (_beside(values, seeds, keys, dims, groups).withColumn("_near", F.expr(_least(known)))
               .groupBy(*seeds.columns)
               .agg(F.expr("min_by(f, struct(-_near, f))").alias("_next"), F.max("_near").alias("_far")))
        placed = [f"CASE WHEN _far > 0 THEN _next[{i}] END AS {c}"
                  for i, c in enumerate(_coordinates("seed", seed_no, dims))]
        grown = _materialise(far.selectExpr(*seeds.columns, *placed), seed_no)
        seeds.unpersist()
        seeds = grown
    listed = F.array(*[F.struct(F.lit(j).alias("seed_no"), F.array(*_coordinates("seed", j, dims)).alias("centre"))
                       for j in range(max_k)])
    found = seeds.select(*keys, F.explode(listed).alias("_s")).select(*keys, "_s.*").where("centre[0] IS NOT NULL")
    out = cut_lineage(found)
    seeds.unpersist()
    return out


def _materialise(df: DataFrame, round_no: int) -> DataFrame:
    """Keep a round's small result: cached, and checkpointed every few rounds
    so that recovery after a lost executor never replays a long history."""
    if round_no % CHECKPOINT_EVERY == 0:
        return cut_lineage(df)
    df = df.persist()
    df.count()
    return df


def _round(values: DataFrame, centres: DataFrame, keys: Sequence[str], dims: int,
           groups: int, width: int) -> DataFrame:
    """One Lloyd round: assign to the nearest used centre, aggregate the members."""
    table = _side_by_side(centres, keys, dims, width, ["centre"])
    near = _with_nearest(_beside(values, table, keys, dims, groups), "centre", dims, width)
    used = [f"_used{i}" for i in range(dims)]
    point = [f"_x{i}" for i in range(dims)]
    members = near.select(*keys, "w", *point, *[c.alias(u) for c, u in zip(_own_vector("centre", dims, width), used)])
    sums = members.groupBy(*keys, *used).agg(
        F.sum("w").alias("weight"),
        *[F.sum(F.col(x) * F.col("w")).alias(f"_sum{i}") for i, x in enumerate(point)],
        *[F.min(x).alias(f"_low{i}") for i, x in enumerate(point)],
        *[F.max(x).alias(f"_high{i}") for i, x in enumerate(point)])

    def together(name: str) -> Column:
        return F.array(*[F.col(f"{name}{i}") for i in range(dims)])

    mean = F.array(*[F.col(f"_sum{i}") / F.col("weight") for i in range(dims)])
    return sums.select(*keys, together("_used").alias("used"), mean.alias("centre"), "weight",
                       together("_low").alias("fmin"), together("_high").alias("fmax"),
                       (mean != together("_used")).alias("moved"))


def lloyd(values: DataFrame, seeds: DataFrame, keys: Sequence[str], dims: int,
          max_rounds: int, one_round: Callable[..., DataFrame] = _round) -> DataFrame:
    """Run Lloyd rounds for all groups until no centre moves or ``max_rounds``.

    ``seeds`` holds ``keys..., centre``.  Returns one row per final cluster:
    ``keys..., cluster, used, centre, weight, fmin, fmax`` where ``used`` is
    the centre that assigned the members, ``centre`` their exact mean and
    ``cluster`` the 0-based rank of ``centre`` within its group.

    Each round is one job: it caches the new centre table and counts the
    centres that moved; a group that has converged is a fixed point, so
    running further rounds for other groups leaves it unchanged.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    keys = list(keys)
    centres = cut_lineage(seeds.select(*keys, "centre"))
    groups, width = centres.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    result = None
    for round_no in range(1, max_rounds + 1):
        step = one_round(values, centres, keys, dims, groups, width)
        step = cut_lineage(step) if round_no % CHECKPOINT_EVERY == 0 else step.persist()
        moved = step.where("moved").count()
        if result is not None:
            result.unpersist()
        result = step
        if moved == 0:
            break
        centres = result.select(*keys, "centre")
    final = cut_lineage(number_clusters(result.drop("moved"), keys))
    result.unpersist()
    return final


def number_clusters(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number clusters 0 up within each group in ascending order of centre.

    The table holds at most k rows per group, so ranking it is cheap.
    """
    order = Window.partitionBy(*keys).orderBy("centre")
    return clusters.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))


def kmeans(values: DataFrame, keys: Sequence[str], dims: int, k: int | DataFrame,
           max_rounds: int) -> DataFrame:
    """Seed farthest-first and run Lloyd rounds; ``k`` is an int or a table of
    ``keys..., k`` giving each group its own number of clusters (groups
    missing from the table are left out)."""
    keys = list(keys)
    if isinstance(k, int):
        return lloyd(values, seed_farthest_first(values, keys, dims, k), keys, dims, max_rounds)
    per_group = k.select(*keys, F.col("k").cast("int").alias("_k"))
    wanted = join_small(values, per_group, keys, "left_semi")
    most = per_group.agg(F.max("_k")).first()[0] or 1
    seeds = seed_farthest_first(wanted, keys, dims, most).join(per_group, keys).where("seed_no < _k")
    return lloyd(wanted, seeds, keys, dims, max_rounds)


def kmeans_sweep(values: DataFrame, keys: Sequence[str], dims: int, ks: Sequence[int],
                 max_rounds: int) -> DataFrame:
    """Fit every k in ``ks`` for every group; the result carries ``k``, and
    ``wss`` and ``sil_sum`` per cluster (see ``cluster_scores``).

    Seeds are computed once up to the largest k and shared as prefixes, and
    all k share each pass over the values.  Values of one dimension are packed
    first (see ``shelfwise.operators.line_runs``).
    """
    keys = list(keys)
    each_k = F.explode(F.array(*[F.lit(int(k)) for k in ks]))
    if dims == 1:
        runs = line_runs.pack(values, keys).persist()
        try:
            seeds = line_runs.seeds(runs, keys, max(ks)).withColumn("k", each_k).where("seed_no < k")
            return line_runs.scores(runs, lloyd(runs, seeds, [*keys, "k"], 1, max_rounds, line_runs.one_round), keys)
        finally:
            runs.unpersist()
    seeds = seed_farthest_first(values, keys, dims, max(ks)).withColumn("k", each_k).where("seed_no < k")
    swept = values.withColumn("k", each_k)
    return cluster_scores(swept, lloyd(swept, seeds, [*keys, "k"], dims, max_rounds), [*keys, "k"], dims)


def _width(clusters: DataFrame) -> int:
    """Clusters in the group that has most."""
    return (clusters.agg(F.max("cluster")).first()[0] or 0) + 1


def assign(df: DataFrame, clusters: DataFrame, keys: Sequence[str], dims: int,
           features: Sequence[Column | str] | None = None) -> DataFrame:
    """Attach ``cluster`` to each row of ``df`` by its nearest used centre.

    This reproduces the membership of the last round exactly.  ``df`` needs
    the feature vector ``f`` or the ``features`` to build it from.
    """
    keys = list(keys)
    if features is not None:
        feats = [F.col(c) if isinstance(c, str) else c for c in features]
        df = df.withColumn("f", F.array(*[c.cast("double") for c in feats]))
    width = _width(clusters)
    table = _side_by_side(clusters, keys, dims, width, ["used"], ["cluster"])
    near = _with_nearest(_beside(df, table, keys, dims), "used", dims, width)
    return near.select(*df.columns, _own([f"_cluster{j}" for j in range(width)]).alias("cluster"))


def cluster_scores(values: DataFrame, clusters: DataFrame, keys: Sequence[str], dims: int) -> DataFrame:
    """``clusters`` with ``wss``, the weighted sum of squared distances to the
    cluster's mean, and ``sil_sum``, the weighted sum of member silhouettes.

    The mean squared distance from x to the members of a cluster with mean c,
    size n and spread wss is ``|x - c|^2 + wss / n``, so silhouettes need two
    passes over the values and no pairs.
    """
    keys = list(keys)
    width = _width(clusters)
    # clusters are numbered by their means, so a cluster's number is its position side by side
    # never null: joins by it would else test the whole choice of a cluster for null, in more code than Spark compiles
    members = assign(values, clusters, keys, dims).withColumn("_at", F.coalesce("cluster", F.lit(-1))).drop("cluster")
    gaps = [_distance(_coordinates("centre", j, dims)) for j in range(width)]
    means = _side_by_side(clusters, keys, dims, width, ["centre"])
    spread = _beside(members, means, keys, dims).groupBy(*keys, F.col("_at").alias("cluster")).agg(
        F.sum(_own(gaps) * F.col("w")).alias("wss"))
    spread = cut_lineage(clusters.join(spread, [*keys, "cluster"]).withColumn("share", F.col("wss") / F.col("weight")))

    apart = [f"_apart{j}" for j in range(width)]
    statistics = _side_by_side(spread, keys, dims, width, ["centre"], ["weight", "share"])
    scored = _beside(members, statistics, keys, dims).withColumns(
        {a: F.expr(f"{gap} + _share{j}") for j, (a, gap) in enumerate(zip(apart, gaps))})
    size = _own([f"_weight{j}" for j in range(width)])
    own = F.try_divide(size, size - 1) * _own(apart)
    other = F.expr(_least([f"CASE WHEN _at != {j} THEN {a} END" for j, a in enumerate(apart)]))
    # null, and so 0, for a lone member, a lone cluster and equal points
    score = F.coalesce(F.try_divide(F.col("_other") - F.col("_own"), F.greatest("_other", "_own")), F.lit(0.0))
    single = F.col("_own").isNull() | F.col("_other").isNull()
    sums = (scored.select(*keys, "w", F.col("_at").alias("cluster"), own.alias("_own"), other.alias("_other"))
            .groupBy(*keys, "cluster").agg(F.sum(F.when(single, 0.0).otherwise(score) * F.col("w")).alias("sil_sum")))
    return cut_lineage(spread.drop("share").join(sums, [*keys, "cluster"]))


def group_scores(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., clusters, wss, silhouette`` per group from a scored cluster table."""
    keys = list(keys)
    return clusters.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.sum("wss").alias("wss"),
        (F.sum("sil_sum") / F.sum("weight")).alias("silhouette"))
