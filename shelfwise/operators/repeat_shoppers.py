"""Which shoppers who got an offer will come back, learned from earlier offers.

A logistic regression on four labels: store chain, offer, market and offer date.
Labels are hashed into a fixed number of columns, so no list of them is gathered, and
shoppers with the same labels are counted before the fit, so its cost follows the
distinct combinations.  Effects of labels are held towards 0 as by a normal prior:
rare labels hardly move a prediction, and common ones follow their data.

Shoppers are dealt into parts by their id, and each part is scored by the model of
the others, so no prediction has seen its shopper's outcome.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import join_small

LABELS = ("chain", "offer", "market", "offerdate")
FOLDS = 5
HASHED_COLUMNS = 1 << 16
# Precision of the prior on each label's effect, in log-odds: a standard deviation of about 0.3.
PRIOR = 10.0
MAX_ITER = 20
TOLERANCE = 1e-4


def outcome() -> Column:
    """1 for a shopper who came back, 0 for one who did not, else null."""
    return F.when(F.col("repeater") == "t", 1.0).when(F.col("repeater") == "f", 0.0)


def _labelled(offers: DataFrame) -> DataFrame:
    """``id, outcome, _fold`` and the labels as text, where a missing one is a label of its own."""
    labels = [F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in LABELS]
    return offers.select("id", outcome().alias("outcome"), F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("_fold"), *labels)


def _hashed(rows: DataFrame) -> DataFrame:
    return FeatureHasher(inputCols=list(LABELS), categoricalCols=list(LABELS), numFeatures=HASHED_COLUMNS,
                         outputCol="features").transform(rows)


def _fit(counts: DataFrame) -> LogisticRegressionModel:
    """The model of labelled counts, to which half a shopper of either outcome without labels
    is added, so that one-sided and empty tables have a model too."""
    half = counts.sparkSession.range(2).select(
        F.col("id").cast("double").alias("outcome"), F.lit(0.5).alias("n"), *[F.lit(None).cast("string").alias(c) for c in LABELS])
    rows = counts.select("outcome", F.col("n").cast("double").alias("n"), *LABELS).unionByName(half)
    total = rows.agg(F.sum("n")).first()[0]
    return LogisticRegression(featuresCol="features", labelCol="outcome", weightCol="n", maxIter=MAX_ITER, tol=TOLERANCE,
                              standardization=False, regParam=PRIOR / total).fit(_hashed(rows))


def predict_return(offers: DataFrame) -> DataFrame:
    """``id, probability`` for every row of ``offers``, those with unknown outcome included."""
    rows = _labelled(offers)
    counts = (rows.where("outcome IS NOT NULL").groupBy("_fold", "outcome", *LABELS)
              .agg(F.count(F.lit(1)).alias("n")).persist())
    try:
        counts.count()
        with ThreadPool(FOLDS) as pool:
            models = pool.map(inheritable_thread_target(offers.sparkSession)(_fit), [counts.where(F.col("_fold") != k) for k in range(FOLDS)])
    finally:
        counts.unpersist()
    scored = _hashed(rows)
    for k, model in enumerate(models):
        scored = model.setProbabilityCol(f"_p{k}").setRawPredictionCol("").setPredictionCol("").transform(scored)
    own = F.coalesce(*[F.when(F.col("_fold") == k, vector_to_array(f"_p{k}")[1]) for k in range(FOLDS)])
    return scored.select("id", own.alias("probability"))


def prediction_errors(offers: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: ``shoppers`` with a known outcome and the mean squared error of the
    ``model``, of the ``overall_mean``, and of the ``offer_mean`` of the other shoppers with the same offer."""
    known = offers.select("id", "offer", outcome().alias("outcome")).where("outcome IS NOT NULL").join(predictions, "id")
    per_offer = known.groupBy("offer").agg(F.count(F.lit(1)).alias("_n"), F.sum("outcome").alias("_back")).withColumnRenamed("offer", "_offer")
    n, back = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("outcome"), F.lit(0.0))).first()
    # a lone shopper of an offer is compared with all others, and with nobody else about, with 0
    others = F.coalesce(F.try_divide(F.col("_back") - F.col("outcome"), F.col("_n") - 1),
                        F.try_divide(F.lit(back) - F.col("outcome"), F.lit(n - 1)), F.lit(0.0))
    beside = join_small(known, per_offer, F.col("offer").eqNullSafe(F.col("_offer")))

    def error(guess: Column) -> Column:
        return F.avg(F.pow(guess - F.col("outcome"), 2))

    return beside.agg(F.count(F.lit(1)).alias("shoppers"), error(F.col("probability")).alias("model"),
                      error(F.lit(back / n if n else 0.0)).alias("overall_mean"), error(others).alias("offer_mean"))
