"""The products that most visits looked at each day, kept up to date from the stream of page hits.

The stream's state holds every (day, product, visit) once, so a visit counts once
however often it hits the product or its hits are delivered, and the counts per
day and product grow from it.  Each micro-batch appends the counts it changed to a
log, by day.  Counts only grow, so the largest one logged is the current one, and
a batch that is repeated after a failure changes nothing.  Then the rankings of
the days that changed are published anew, each replacing its earlier version.

A hit counts on its own day however late it arrives, so state is never dropped;
for long runs choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

HIT_SCHEMA = ("visit_id string, hit_start_date_time timestamp, content_id string, hit_type_id string, product_id string, "
              "product_category_id string, status_id string, running_time_millis bigint, number_of_bytes bigint, "
              "server_ip_address string")
RANKING_SCHEMA = "rank int, product_id string, visits bigint, day date"
TOP = 10


def daily_visits(hits: DataFrame) -> DataFrame:
    """``day, product_id, visits``: distinct visits per product and UTC day, from a table or a stream."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("hit_start_date_time") / 86_400_000_000).cast("int"))
    seen = (hits.where(F.col("visit_id").isNotNull() & F.col("product_id").isNotNull())
            .select(day.alias("day"), "product_id", "visit_id").dropDuplicates())
    return seen.groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("visits"))


def rank_products(counts: DataFrame, most: int = TOP) -> DataFrame:
    """``day, rank, product_id, visits``: each day's products with most visits, ties by the lower id."""
    order = Window.partitionBy("day").orderBy(F.desc("visits"), F.asc("product_id"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("day", "rank", "product_id", "visits"))


def start_trending_stream(hits: DataFrame, counts_log: str, ranking: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Follow the stream of hits and publish the rankings as a table by day in ``ranking``.

    Started again with the same folders, it goes on where it stopped.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist()
        try:
            days = [row["day"] for row in changed.select("day").distinct().collect()]
            if not days:
                return
            changed.repartition("day").write.mode("append").partitionBy("day").parquet(counts_log)
            logged = spark.read.schema("product_id string, visits bigint, day date").parquet(counts_log)
            counts = logged.where(F.col("day").isin(days)).groupBy("day", "product_id").agg(F.max("visits").alias("visits"))
            (rank_products(counts).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(ranking))
        finally:
            changed.unpersist()

    return (daily_visits(hits).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
