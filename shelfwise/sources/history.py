"""The history of chosen band counts per category.

Each run appends its rows with a run id and a record time; older runs are
never rewritten.  Later runs have greater run ids.  Reading the history keeps, per
category, the value of its latest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_optimal_k(ks: DataFrame, path: str, run_id: str | None = None) -> None:
    """Append ``category, optimal_k, run_id`` rows, stamped with the time of the run."""
    rows = ks if run_id is None else ks.withColumn("run_id", F.lit(run_id))
    rows.select("category", "optimal_k", "run_id", F.current_timestamp().alias("recorded_at")) \
        .write.mode("append").parquet(path)


def latest_optimal_k(history: DataFrame) -> DataFrame:
    """``category, optimal_k, run_id`` of the greatest run id of each category.

    A run that was repeated may have recorded several values; the smallest counts.
    """
    latest = F.max(F.struct("run_id", (-F.col("optimal_k")).alias("k")))
    return history.groupBy("category").agg(latest.alias("l")).select(
        "category", (-F.col("l.k")).cast("int").alias("optimal_k"), "l.run_id")
