"""Order-line state job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import order_lines as ol
from shelfwise.sources.tables import load_table


def current_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order line, its most recently recorded version."""
    return ol.current_order_lines(load_table(spark, tables, "order_item"))


# Reference SQL (DuckDB) for the job above: latest version per order line.
CURRENT_ORDER_LINES_SQL = """
SELECT order_id, order_item_seq_id, product_id, quantity, unit_price, item_description, status_id,
       order_date, created_stamp
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_seq_id
        ORDER BY created_stamp DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, item_description DESC NULLS LAST, status_id DESC NULLS LAST,
                 order_date DESC NULLS LAST) AS rn
      FROM order_item)
WHERE rn = 1
"""
