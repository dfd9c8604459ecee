"""Lifetime-value regression and ALS: fitted values agree with independent computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import lifetime_value as lv


def test_unregularised_fit_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, size=(300, 6)) * 25
    y = x @ np.array([1.0, 2.0, 3.0, 0.5, 0.0, 4.0]) + 100 + rng.normal(0, 5, 300)
    rows = [(i, *map(int, x[i]), int(round(y[i]))) for i in range(300)]
    df = spark.createDataFrame(rows, "cust_id long, month_1 int, month_2 int, month_3 int, month_4 int, "
                                     "month_5 int, month_6 int, clv int")
    model = lv.fit(df, reg=0.0, l1_ratio=0.0, max_iter=100)
    design = np.hstack([x, np.ones((300, 1))])
    coef, *_ = np.linalg.lstsq(design, np.array([r[-1] for r in rows], dtype=float), rcond=None)
    got = [v for _, v in lv.coefficients(model)]
    assert got == pytest.approx(list(coef), rel=1e-4, abs=1e-3)
    metrics = {r.metric: r.value for r in lv.metrics(lv.score(model, df)).collect()}
    resid = np.array([r[-1] for r in rows]) - design @ coef
    assert metrics["rmse"] == pytest.approx(float(np.sqrt(np.mean(resid ** 2))), rel=1e-4)


def test_correlations(spark):
    df = spark.createDataFrame([(1, 2, 5), (2, 4, 3), (3, 7, 3), (4, 8, 1)], "a int, b int, c int")
    pearson = {(r.col_a, r.col_b): r.corr for r in lv.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert pearson[("a", "a")] == 1.0
    assert pearson[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4, 7, 8])[0, 1])
    spearman = {(r.col_a, r.col_b): r.corr for r in lv.correlation_matrix(df, ["a", "c"], "spearman").collect()}
    # ranks of c with ties averaged: 4, 2.5, 2.5, 1
    assert spearman[("a", "c")] == pytest.approx(np.corrcoef([1, 2, 3, 4], [4, 2.5, 2.5, 1])[0, 1])


def test_ranks_where_most_rows_hold_one_value(spark):
    values = [0] * 400 + [5, 3, 3, 9, -1]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "spend int, n int").repartition(5)
    got = {r.n: r.spend for r in lv.average_ranks(df, ["spend", "n"]).collect()}
    ranks = [sum(o < v for o in values) + (values.count(v) + 1) / 2 for v in values]
    assert got == {i + 1.0: rank for i, rank in enumerate(ranks)}


def test_month_correlation_is_null_for_constant_columns(spark):
    df = spark.createDataFrame([(1, 5, 1, 1, 1, 1, 10), (2, 5, 2, 2, 2, 2, 20), (3, 5, 3, None, 3, 3, 30)],
                               "month_1 int, month_2 int, month_3 int, month_4 int, month_5 int, month_6 int, clv int")
    got = {r.month: (r.rows, r.corr) for r in lv.month_correlation(df).collect()}
    assert got["month_2"] == (3, None)
    assert got["month_4"][0] == 2
    assert got["month_1"][1] == pytest.approx(1.0)
