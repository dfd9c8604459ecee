"""Sessions of page hits within visits, kept up to date from the stream of hits.

A session ends after 30 idle minutes.  Two hits in the same half hour of the clock
are always less than that apart, so the stream's state holds one row per visit and
half hour: first and last hit, number of hits, products.  A visit that never ends is
thus spread over many keys.  Each micro-batch appends the rows it changed to a log.
Hits are only ever added to a half hour, so its row with most hits is the current
one, and a batch that is repeated after a failure changes nothing.

``join_half_hours`` makes sessions of the current rows.  A late hit that lengthens a
session, or joins two, therefore takes effect wherever in time it falls, and no state
is dropped; for long runs choose the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

IDLE_MICROS = 30 * 60 * 1_000_000
LOG_SCHEMA = ("visit_id string, half_hour bigint, first_hit timestamp, last_hit timestamp, hits bigint, "
              "products array<string>")


def half_hours(hits: DataFrame) -> DataFrame:
    """``visit_id, half_hour, first_hit, last_hit, hits, products``, from a table or a stream.

    Equal rows are one hit.  Hits without a visit or a time are left out.
    """
    micros = F.unix_micros("hit_start_date_time")
    return (hits.where(F.col("visit_id").isNotNull() & F.col("hit_start_date_time").isNotNull()).dropDuplicates()
            .groupBy("visit_id", (micros - F.pmod(micros, F.lit(IDLE_MICROS))).alias("half_hour"))
            .agg(F.min("hit_start_date_time").alias("first_hit"), F.max("hit_start_date_time").alias("last_hit"),
                 F.count(F.lit(1)).alias("hits"), F.collect_set("product_id").alias("products")))


def current_half_hours(log: DataFrame) -> DataFrame:
    """The latest version of each half hour in the log."""
    version = F.struct("first_hit", "last_hit", "hits", "products")
    return log.groupBy("visit_id", "half_hour").agg(F.max_by(version, "hits").alias("_latest")).select("visit_id", "_latest.*")


def join_half_hours(active: DataFrame) -> DataFrame:
    """``visit_id, session_start, session_end, hits, products``: half hours less than 30 idle minutes apart, joined."""
    in_order = Window.partitionBy("visit_id").orderBy("first_hit")
    idle = F.unix_micros("first_hit") - F.unix_micros(F.lag("last_hit").over(in_order))
    begins = F.when(F.coalesce(idle >= IDLE_MICROS, F.lit(True)), F.col("first_hit"))
    placed = (active.withColumn("_begins", begins)
              .withColumn("session_start", F.last("_begins", ignorenulls=True).over(in_order)))
    # one row per product, of which the first carries the hits
    listed = placed.select("visit_id", "session_start", "last_hit", "hits", F.posexplode_outer("products").alias("_at", "product_id"))
    return listed.groupBy("visit_id", "session_start").agg(
        F.max("last_hit").alias("session_end"),
        F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("hits"))).alias("hits"),
        F.count_distinct("product_id").alias("products")).select("visit_id", "session_start", "session_end", "hits", "products")


def start_session_stream(hits: DataFrame, log: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow the stream of hits and log the half hours that change.

    Started again with the same folders, it goes on where it stopped.
    """
    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(log)

    return (half_hours(hits).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
