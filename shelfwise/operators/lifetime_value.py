"""Customer lifetime value: an elastic-net regression of value on six periods
of spend, its scoring, metrics and the correlations behind it.

Fitting uses MLlib's ``LinearRegression``, which aggregates gradients across
executors (tree aggregation), so the training table is never gathered.  The
fitted model is seven numbers; scoring applies them as one column
expression, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, join_small

MONTHS = tuple(f"month_{i}" for i in range(1, 7))
LABEL = "clv"
# Settings of the lifetime-value model: iterations, regularisation, L1 share.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET = 0.8


def training_rows(history: DataFrame, features: Sequence[str] = MONTHS, label: str = LABEL) -> DataFrame:
    """Rows with no null among the features and the label; repeats stay."""
    return history.na.drop(how="any", subset=[*features, label])


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns to one MLlib vector, in order and unscaled."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit(rows: DataFrame, features: Sequence[str] = MONTHS, label: str = LABEL,
        max_iter: int = MAX_ITER, reg: float = REG_PARAM, l1_ratio: float = ELASTIC_NET) -> LinearRegressionModel:
    """Elastic-net linear regression with intercept on standardised features."""
    lr = LinearRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg,
                          elasticNetParam=l1_ratio, standardization=True, fitIntercept=True)
    data = assemble_features(rows.select(*features, F.col(label).cast("double").alias(label)), features)
    return lr.fit(data)


def prediction_expr(model: LinearRegressionModel, features: Sequence[str] = MONTHS):
    """The model as a column expression: intercept plus coefficients times features."""
    expr = F.lit(float(model.intercept))
    for name, coef in zip(features, model.coefficients.toArray()):
        expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
    return expr


def score(model: LinearRegressionModel, rows: DataFrame, features: Sequence[str] = MONTHS,
          label: str = LABEL, key: str = "cust_id") -> DataFrame:
    """``cust_id, clv, prediction, residual`` for every row."""
    pred = prediction_expr(model, features)
    return rows.select(key, label, pred.alias("prediction")).withColumn(
        "residual", F.col(label).cast("double") - F.col("prediction"))


def coefficients(model: LinearRegressionModel, features: Sequence[str] = MONTHS):
    """``(term, value)`` pairs of the fitted model, intercept last."""
    pairs = [(name, float(c)) for name, c in zip(features, model.coefficients.toArray())]
    return pairs + [("intercept", float(model.intercept))]


def metrics(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """``metric, value``: training RMSE and R-squared, aggregated on executors.

    The label's mean comes from a scalar subquery, so the total sum of
    squares is summed around it rather than from raw moments.
    """
    y = F.col(label).cast("double")
    mean = scored.select(F.avg(y)).scalar()
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.sum((y - mean) * (y - mean)).alias("sst"))
    rmse = F.sqrt(F.col("sse") / F.col("n"))
    r2 = F.lit(1.0) - F.col("sse") / F.col("sst")
    return sums.select(F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), rmse.alias("value")),
        F.struct(F.lit("r2").alias("metric"), r2.alias("value")))).alias("m")).select("m.*")


def month_correlation(history: DataFrame, months: Sequence[str] = MONTHS, label: str = LABEL) -> DataFrame:
    """``month, rows, corr``: Pearson correlation of each period with the label.

    One pass computes every period's count and correlation over the rows where
    neither side is null.  The correlation is the population covariance over
    the product of population deviations (the same value ``corr`` gives), with
    the division guarded, so a constant column gives null instead of failing.
    """
    y = F.col(label).cast("double")
    aggs = []
    for m in months:
        x = F.col(m).cast("double")
        both = x.isNotNull() & y.isNotNull()
        spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
        aggs += [F.count(F.when(both, 1)).alias(f"{m}__n"),
                 F.try_divide(F.covar_pop(x, y), F.when(spread > 0, spread)).alias(f"{m}__r")]
    wide = history.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), F.col(f"{m}__n").alias("rows"), F.col(f"{m}__r").alias("corr"))
        for m in months]))
    return wide.select(rows.alias("r")).select("r.month", "r.rows", "r.corr")


def average_ranks(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``cols`` with each value replaced by its rank in the column, equal values
    sharing their average rank; rows with a null among them are left out.

    Only the counts of distinct values are sorted, over all tasks; each sorted
    part then adds the rows in the parts before it.  A value that most rows
    hold is thus one counted row.
    """
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))
    counted = (numbers.select(cells.alias("cell")).select("cell.*")
               .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ordered = cut_lineage(counted.orderBy("column", "value").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("column", "part").agg(F.sum("n").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("column").orderBy("part")) - F.col("total")
    upto = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    ranks = cut_lineage(ordered.join(parts.select("column", "part", earlier.alias("earlier")), ["column", "part"])
                        .select("column", "value", (F.col("earlier") + upto - (F.col("n") - 1) / 2).alias("rank")))
    for c in cols:
        of_column = ranks.where(F.col("column") == c).select(F.col("value").alias(c), F.col("rank").alias("_rank"))
        numbers = join_small(numbers, of_column, c).withColumn(c, F.col("_rank")).drop("_rank")
    return numbers.select(*cols)


def correlation_matrix(rows: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    """``col_a, col_b, corr`` for every ordered pair of ``cols``.

    MLlib computes the matrix on executors (for Spearman, of the average
    ranks); the result is a ``len(cols)``-square matrix whatever the row count.  NaN (a constant
    column) becomes null.
    """
    cols = list(cols)
    if method == "spearman":
        rows = average_ranks(rows, cols)
    vec = assemble_features(rows.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols, "v")
    matrix = Correlation.corr(vec, "v", "pearson").head()[0].toArray()
    spark = rows.sparkSession
    data = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            value = float(matrix[i][j])
            data.append((a, b, None if value != value else value))
    return spark.createDataFrame(data, "col_a string, col_b string, corr double")


def spend_history(orders: DataFrame, customer: str = "o_custkey", time: str = "o_orderdate",
                  price: str = "o_totalprice") -> DataFrame:
    """``cust_id, month_1 .. month_6, clv``: spend in six periods of 30 days from the first order, and in total.

    Customers whose six periods are not over at the latest order are left out.
    Orders are first added up per customer and instant, then joined to the
    customer's start, so no customer's orders are gathered in one task.
    """
    kept = (orders.where(F.col(customer).isNotNull() & F.col(time).isNotNull())
            .select(F.col(customer).cast("bigint").alias("cust_id"), F.unix_micros(F.col(time).cast("timestamp")).alias("at"),
                    F.coalesce(F.col(price).cast("double"), F.lit(0.0)).alias("spent")))
    period = 30 * 86_400_000_000
    latest = kept.select(F.max("at")).scalar()
    starts = kept.groupBy("cust_id").agg(F.min("at").alias("start")).where(F.col("start") + len(MONTHS) * period <= latest)
    placed = (kept.groupBy("cust_id", "at").agg(F.sum("spent").alias("spent")).join(starts, "cust_id")
              .withColumn("month", F.floor((F.col("at") - F.col("start")) / period) + 1))
    months = [F.sum(F.when(F.col("month") == i, F.col("spent")).otherwise(0.0)).alias(name) for i, name in enumerate(MONTHS, 1)]
    return placed.groupBy("cust_id").agg(*months, F.sum("spent").alias(LABEL))
