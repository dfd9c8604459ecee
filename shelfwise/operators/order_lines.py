"""Current state of order lines from repeated extracts.

An order line (``order_id, order_item_seq_id``) may arrive many times: as an
exact repeat, or with a new status and a later ``created_stamp``.  The current
version is the one recorded last; among versions recorded at the same
instant the greatest by the remaining columns in table order wins (nulls
lowest, text in binary order).  That rule is a ``max`` over a struct, which
Spark computes with partial aggregation before the shuffle, and which is
idempotent, commutative and associative: merging extracts in any order or
grouping, or merging the result again, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("order_id", "order_item_seq_id")
VERSION_ORDER = ("created_stamp", "product_id", "quantity", "unit_price", "item_description",
                 "status_id", "order_date")
COLUMNS = ("order_id", "order_item_seq_id", "product_id", "quantity", "unit_price", "item_description",
           "status_id", "order_date", "created_stamp")


def current_order_lines(*extracts: DataFrame) -> DataFrame:
    """One row per order line: its latest recorded version."""
    rows = extracts[0].select(*COLUMNS)
    for more in extracts[1:]:
        rows = rows.unionByName(more.select(*COLUMNS))
    latest = rows.groupBy(*KEY).agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    return latest.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VERSION_ORDER]).select(*COLUMNS)


def upsert_current_order_lines(current: DataFrame | None, extract: DataFrame, path: str) -> DataFrame:
    """Merge an extract into the current table and write the result to ``path``.

    ``path`` must be a new location (a versioned folder); the merged table is
    returned read back from it.  Rerunning with the same or older extracts
    yields the same rows.
    """
    merged = current_order_lines(extract) if current is None else current_order_lines(current, extract)
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.parquet(path)
