"""Grouped exact k-means, silhouette, elbow and the price-band report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import kmeans as km
from shelfwise.operators import pricing
from tests.brute import kmeans_rows, silhouette_rows

PRICES = [10, 10, 10, 20, 20, 99]


def _lines(spark, groups):
    rows = [(f"p{i}", Decimal(str(p)) if p is not None else None, cat)
            for cat, prices in groups.items() for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "product_id string, unit_price decimal(18,3), category string")


def test_three_distinct_prices_give_three_clusters(spark):
    clusters = pricing.category_price_clusters(_lines(spark, {"A": PRICES}), 5)
    got = sorted((r.cluster, float(r.min_price), float(r.max_price), r.transactions) for r in clusters.collect())
    assert got == [(0, 10.0, 10.0, 3), (1, 20.0, 20.0, 2), (2, 99.0, 99.0, 1)]


def test_silhouette_and_elbow_by_k(spark):
    lines = _lines(spark, {"A": PRICES})
    sil = {r.k: r.silhouette for r in pricing.silhouette_by_k(lines, ks=(2, 3, 4, 5)).collect()}
    assert sil[2] == pytest.approx(0.826171, abs=1e-6)
    for k in (3, 4, 5):
        assert sil[k] == pytest.approx(0.833333, abs=1e-6)
    wss = {r.k: r.wssse for r in pricing.elbow_by_k(lines, ks=(2, 3, 4, 5)).collect()}
    assert wss[2] == pytest.approx(120.0)
    assert wss[3] == wss[4] == wss[5] == 0.0


def test_optimal_k_prefers_smaller_k_on_ties_and_one_for_flat_prices(spark):
    lines = _lines(spark, {"A": PRICES, "FLAT": [5, 5, 5]})
    scores = pricing.silhouette_by_k(lines)
    got = {r.category: r.optimal_k for r in pricing.optimal_k(scores).collect()}
    assert got == {"A": 3, "FLAT": 1}


def test_report_drops_unpriced_lines_and_cheaper_band_wins_ties(spark):
    order_item = spark.createDataFrame(
        [("o", "a", Decimal(p) if p is not None else None) for p in ["10", "10", "10", "20", "20", "99", "0", None]]
        + [("o", "b", Decimal(p)) for p in ["10", "10", "50", "50"]],
        "order_id string, product_id string, unit_price decimal(18,3)")
    product = spark.createDataFrame(
        [("a", "A"), ("b", "B"), ("c", None), ("d", "NULL")], "product_id string, primary_product_category_id string")
    report = {r.category: r for r in pricing.category_price_ranges(order_item, product).collect()}
    assert set(report) == {"A", "B"}
    a, b = report["A"], report["B"]
    assert (float(a.min_price), float(a.max_price), a.transactions, a.total_transactions, a.percentage) == \
        (10.0, 10.0, 3, 6, 50.0)
    assert (float(b.min_price), float(b.max_price), b.transactions) == (10.0, 10.0, 2)


def test_empty_input_gives_empty_report_with_schema(spark):
    order_item = spark.createDataFrame([], "order_id string, product_id string, unit_price decimal(18,3)")
    product = spark.createDataFrame([], "product_id string, primary_product_category_id string")
    report = pricing.category_price_ranges(order_item, product)
    assert report.columns == list(pricing.REPORT_COLUMNS)
    assert report.count() == 0


def test_price_clusters_match_row_by_row_version(spark, data_root):
    from shelfwise.sources.tables import load_table

    root = f"{data_root}/sf0.001"
    lines = pricing.priced_lines(load_table(spark, root, "order_item"), load_table(spark, root, "product"))
    rows = lines.collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append((int(r.unit_price * 1000),))
    clusters = pricing.category_price_clusters(lines)
    got = {}
    for r in clusters.collect():
        got.setdefault(r.category, []).append((r.cluster, r.transactions, float(r.min_price), float(r.max_price)))
    assert set(got) == set(by_cat)
    for cat, pts in by_cat.items():
        labels, order, groups, means = kmeans_rows(pts, 5, 20)
        expected = []
        for idx, centre in enumerate(order):
            members = [p[0] for p, lab in zip(pts, labels) if lab == idx]
            expected.append((idx, len(members), min(members) / 1000, max(members) / 1000))
        assert sorted(got[cat]) == expected, cat


def test_silhouette_matches_pairwise_definition(spark):
    import random


    rnd = random.Random(7)
    prices = [rnd.choice([5, 7, 8, 20, 21, 40, 41, 42, 90, 100, 100]) for _ in range(60)]
    lines = _lines(spark, {"A": prices})
    got = {r.k: r.silhouette for r in pricing.silhouette_by_k(lines, ks=(2, 3, 4)).collect()}
    for k in (2, 3, 4):
        labels, *_ = kmeans_rows([(p * 1000,) for p in prices], k, 20)
        assert got[k] == pytest.approx(silhouette_rows([(p,) for p in prices], labels), abs=1e-9)


def test_multidimensional_segments_match_row_by_row_version(spark):
    import random

    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 5), rnd.randint(0, 3), rnd.randint(0, 100) if i % 7 else 900) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a int, b int, c int").withColumn("_g", F.lit(0))
    values = km.compress(df, ["_g"], ["a", "b", "c"])
    clusters = km.kmeans(values, ["_g"], 3, 6, 10)
    labelled = {r.id: r.cluster for r in km.assign(df, clusters, ["_g"], 3, ["a", "b", "c"]).collect()}
    labels, *_ = kmeans_rows([r[1:] for r in rows], 6, 10)
    assert [labelled[r[0]] for r in rows] == labels


def test_clusters_do_not_depend_on_partitioning(spark):
    import random

    rnd = random.Random(11)
    prices = [round(rnd.lognormvariate(3, 1), 2) for _ in range(500)]
    lines = _lines(spark, {"A": prices, "B": prices[::3]})
    one = sorted(tuple(r) for r in pricing.category_price_clusters(lines.repartition(1)).drop("used").collect())
    many = sorted(tuple(r) for r in pricing.category_price_clusters(lines.repartition(7)).drop("used").collect())
    assert one == many


def test_sweep_matches_row_by_row_version_for_every_group_and_k(spark):
    import random

    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 40) * 250, rnd.randint(0, 3)) for g in ("x", "y") for _ in range(200)]
    df = spark.createDataFrame([*rows, ("flat", 7, 7), ("flat", 7, 7)], "g string, a long, b long")
    found = {}
    for r in km.kmeans_sweep(km.compress(df, ["g"], ["a", "b"]), ["g"], 2, (2, 3, 5), 10).collect():
        found.setdefault((r.g, r.k), []).append(r)
    assert set(found) == {(g, k) for g in ("x", "y", "flat") for k in (2, 3, 5)}
    assert all([(r.weight, r.wss, r.sil_sum) for r in found["flat", k]] == [(2, 0.0, 0.0)] for k in (2, 3, 5))
    for (g, k), clusters in found.items():
        points = [(a, b) for name, a, b in rows if name == g] or [(7, 7), (7, 7)]
        labels, order, *_ = kmeans_rows(points, k, 10)
        clusters.sort(key=lambda r: r.cluster)
        assert [tuple(r.centre) for r in clusters] == order
        assert [r.weight for r in clusters] == [labels.count(i) for i in range(len(order))]
        silhouette = sum(r.sil_sum for r in clusters) / len(points)
        assert silhouette == pytest.approx(silhouette_rows(points, labels), abs=1e-9)


def test_sweep_on_a_line_reads_packed_values_and_matches_row_by_row_version(spark):
    import random

    from shelfwise.operators import line_runs

    rnd = random.Random(9)
    rows = [(g, rnd.randint(-20, 400) // (1 + i % 2)) for g in ("x", "y") for i in range(300)] + [("flat", 7), ("flat", 7)]
    values = km.compress(spark.createDataFrame([*rows, (None, 5)], "g string, a long"), ["g"], ["a"]).repartition(3)
    # a round reads a row for each group and partition, however many values there are
    assert line_runs.pack(values, ["g"]).count() <= 9 < values.count()
    found = {}
    for r in km.kmeans_sweep(values, ["g"], 1, (2, 5, 9), 10).collect():
        found.setdefault((r.g, r.k), []).append(r)
    assert set(found) == {(g, k) for g in ("x", "y", "flat") for k in (2, 5, 9)}
    for (g, k), clusters in found.items():
        points = [(a,) for name, a in rows if name == g]
        labels, order, *_ = kmeans_rows(points, k, 10)
        clusters.sort(key=lambda r: r.cluster)
        assert [tuple(r.centre) for r in clusters] == order
        for i, r in enumerate(clusters):
            members = [p[0] for p, label in zip(points, labels) if label == i]
            assert (r.weight, r.fmin[0], r.fmax[0]) == (len(members), min(members), max(members))
            assert r.wss == pytest.approx(sum((a - order[i][0]) ** 2 for a in members))
        assert sum(r.sil_sum for r in clusters) / len(points) == pytest.approx(silhouette_rows(points, labels), abs=1e-9)


def test_intervals_hold_the_values_nearest_to_each_centre():
    import numpy as np

    from shelfwise.operators.line_runs import intervals

    rnd = np.random.default_rng(2)
    for _ in range(300):
        x = np.unique(rnd.integers(-50, 50, rnd.integers(1, 30))).astype("f8")
        centres = np.unique(rnd.integers(-180, 180, rnd.integers(1, 9)) / 3)
        nearest = ((x - centres[:, None]) ** 2).argmin(axis=0)
        used, starts = intervals(x, centres)
        assert np.repeat(used, np.diff(starts, append=len(x))).tolist() == nearest.tolist()


def test_scores_of_nine_clusters_run_compiled(spark):
    lines = _lines(spark, {"A": [i * i for i in range(1, 40)]})
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert pricing.silhouette_by_k(lines, ks=(9,)).count() == 1
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_join_small_broadcasts_only_within_the_size_bound(spark, capsys):
    from shelfwise.session import estimated_row_bytes, join_small

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.lit("x"))
    width = estimated_row_bytes(small.schema)
    assert width >= 8 + 8 + 48

    def hinted(df):
        df.explain(mode="extended")
        return "strategy=broadcast" in capsys.readouterr().out

    within = join_small(big, small, "k", max_bytes=10 * width)
    beyond = join_small(big, small, "k", max_bytes=10 * width - 1)
    assert hinted(within) and not hinted(beyond)
    assert sorted(r.k for r in beyond.collect()) == sorted(r.k for r in within.collect()) == list(range(10))


def test_measured_size_counts_long_arrays(spark):
    from shelfwise.session import measured_size

    short = spark.range(3).select("id", F.array(F.lit(1)).alias("a.b"))
    long = spark.range(3).select("id", F.sequence(F.lit(1), F.lit(1000)).alias("a.b"))
    assert measured_size(short)[0] == measured_size(long)[0] == 3
    assert measured_size(long)[1] - measured_size(short)[1] == 3 * 999 * 8


def test_monthly_band_trend_matches_row_by_row_version(spark, data_root):
    from shelfwise.sources.tables import load_table

    root = f"{data_root}/sf0.001"
    lines = pricing.priced_lines(load_table(spark, root, "order_item"), load_table(spark, root, "product"),
                                 extra=["order_date"])
    groups = {}
    for r in lines.where(F.col("order_date").isNotNull()).collect():
        month = r.order_date.astimezone(dt.timezone.utc).strftime("%Y-%m")
        groups.setdefault((r.category, month), []).append((int(r.unit_price * 1000),))
    got = {(r.category, r.month): r for r in pricing.monthly_band_trend(lines).collect()}
    assert set(got) == set(groups)
    for key, pts in groups.items():
        labels, order, *_ = kmeans_rows(pts, 5, 20)
        sizes = [sum(1 for lab in labels if lab == idx) for idx in range(len(order))]
        best = max(range(len(order)), key=lambda idx: (sizes[idx], -idx))
        members = [p[0] for p, lab in zip(pts, labels) if lab == best]
        row = got[key]
        assert (row.transactions, row.total_transactions) == (sizes[best], len(pts)), key
        assert (float(row.min_price), float(row.max_price)) == (min(members) / 1000, max(members) / 1000), key
