"""Customer-lifetime-value jobs over the spend history."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import lifetime_value as lv
from shelfwise.sources.tables import load_table


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    return lv.training_rows(load_table(spark, tables, "clv_history"))


def clv_regression_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the value model and score every training customer."""
    rows = _rows(spark, tables).persist()
    model = lv.fit(rows)
    return lv.score(model, rows)


def clv_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted coefficients per period and the intercept."""
    model = lv.fit(_rows(spark, tables))
    return spark.createDataFrame(lv.coefficients(model), "term string, value double")


def clv_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Training RMSE and R-squared of the value model."""
    rows = _rows(spark, tables).persist()
    return lv.metrics(lv.score(lv.fit(rows), rows))


def clv_training_history(spark: SparkSession, tables: str) -> DataFrame:
    """``iteration, objective`` of the fit, with the total iteration count."""
    return training_history(spark, lv.fit(_rows(spark, tables)))


def training_history(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """``iteration, objective, total_iterations`` of a fitted model."""
    history = list(model.summary.objectiveHistory)
    total = int(model.summary.totalIterations)
    data = [(i, float(v), total) for i, v in enumerate(history)]
    return spark.createDataFrame(data, "iteration int, objective double, total_iterations int")


def clv_month_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of each period's spend with lifetime value."""
    return lv.month_correlation(load_table(spark, tables, "clv_history"))


def clv_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson matrix of the six periods and lifetime value."""
    return lv.correlation_matrix(_rows(spark, tables), [*lv.MONTHS, lv.LABEL], "pearson")


def clv_spearman_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Spearman rank matrix of the six periods and lifetime value."""
    return lv.correlation_matrix(_rows(spark, tables), [*lv.MONTHS, lv.LABEL], "spearman")


def clv_history_build(spark: SparkSession, tables: str) -> DataFrame:
    """The model's training history from customers' orders: spend in their first six months and in total."""
    return lv.spend_history(load_table(spark, tables, "orders"))


def ols_rmse(spark: SparkSession, tables: str) -> float:
    """Training RMSE of ordinary least squares on the same rows, as a yardstick."""
    rows = _rows(spark, tables)
    model = lv.fit(rows, reg=0.0, l1_ratio=0.0, max_iter=100)
    scored = lv.score(model, rows)
    return float(scored.agg(F.sqrt(F.avg(F.col("residual") ** 2))).first()[0])


# Reference SQL (DuckDB): Pearson correlation of each period with the lifetime
# value over the rows where both are present; null when either is constant.
CLV_MONTH_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'month_{i}' AS month,
       count(*) FILTER (WHERE month_{i} IS NOT NULL AND clv IS NOT NULL) AS "rows",
       CASE WHEN var_pop(month_{i}) FILTER (WHERE clv IS NOT NULL) > 0
             AND var_pop(clv) FILTER (WHERE month_{i} IS NOT NULL) > 0
            THEN corr(month_{i}, clv) END AS corr
FROM clv_history""" for i in range(1, 7))

_MATRIX_COLUMNS = [f"month_{i}" for i in range(1, 7)] + ["clv"]


def _matrix_sql(source: str) -> str:
    pairs = [f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS corr FROM {source}"""
             for a in _MATRIX_COLUMNS for b in _MATRIX_COLUMNS]
    return "\nUNION ALL\n".join(pairs)


_COMPLETE_ROWS = ("SELECT * FROM clv_history WHERE "
                  + " AND ".join(f"{c} IS NOT NULL" for c in _MATRIX_COLUMNS))

# Reference SQL (DuckDB): Pearson matrix over the rows with every column present.
CLV_CORRELATION_MATRIX_SQL = f"WITH complete AS ({_COMPLETE_ROWS})\n" + _matrix_sql("complete")

# Reference SQL (DuckDB): Spearman matrix, the Pearson matrix of average ranks.
CLV_SPEARMAN_MATRIX_SQL = (
    f"WITH complete AS ({_COMPLETE_ROWS}),\nranked AS (SELECT "
    + ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
                for c in _MATRIX_COLUMNS)
    + " FROM complete)\n" + _matrix_sql("ranked"))

# Reference SQL (DuckDB): spend in six periods of 30 days from a customer's first order.
CLV_HISTORY_SQL = """
WITH kept AS (SELECT o_custkey AS cust_id, epoch_us(o_orderdate) AS placed_at, coalesce(o_totalprice, 0) AS spent
              FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
placed AS (SELECT *, (placed_at - min(placed_at) OVER (PARTITION BY cust_id)) // 2592000000000 + 1 AS month,
                  min(placed_at) OVER (PARTITION BY cust_id) AS start, max(placed_at) OVER () AS latest FROM kept)
SELECT cust_id, """ + ", ".join(f"coalesce(sum(spent) FILTER (WHERE month = {i}), 0) AS month_{i}" for i in range(1, 7)) + """,
       sum(spent) AS clv
FROM placed WHERE start + 15552000000000 <= latest GROUP BY cust_id
"""
