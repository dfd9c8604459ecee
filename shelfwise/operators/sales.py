"""Sales by category and month, and how far products get from a look to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.baskets import build_baskets
from shelfwise.operators.order_lines import current_order_lines
from shelfwise.operators.profiles import attributed_hits
from shelfwise.session import join_small

NOT_SOLD = ("ITEM_CANCELLED", "ITEM_REJECTED")
NO_CATEGORY = "NULL"
ALL_CATEGORIES = "ALL"


def category_sales(order_item: DataFrame, product: DataFrame) -> DataFrame:
    """``month, category, is_total, orders, units, revenue`` of the current order lines.

    Cancelled and rejected lines are left out, as are lines without an order
    date; missing quantities and prices count as 0.  Lines are first summed per
    order, so a busy month or category is never gathered in one task, and an order
    with several categories counts once in its month's total.
    """
    lines = current_order_lines(order_item).where(
        F.col("order_date").isNotNull() & ~F.coalesce(F.col("status_id").isin(*NOT_SOLD), F.lit(False)))
    day = F.date_from_unix_date(F.floor(F.unix_micros("order_date") / 86_400_000_000).cast("int"))
    categories = product.select("product_id", F.col("primary_product_category_id").alias("category"))
    quantity, price = (F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in
                       (("quantity", "decimal(18,6)"), ("unit_price", "decimal(18,3)")))
    shown = F.explode(F.array(
        F.struct(F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), F.lit(False).alias("is_total")),
        F.struct(F.lit(ALL_CATEGORIES).alias("category"), F.lit(True).alias("is_total"))))
    sold = join_small(lines, categories, "product_id", "left").select(
        F.trunc(day, "month").alias("month"), shown.alias("c"), "order_id",
        quantity.alias("units"), (quantity * price).alias("revenue"))
    per_order = sold.groupBy("month", "c", "order_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return per_order.groupBy("month", "c").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("decimal(28,6)").alias("units"),
        F.sum("revenue").cast("decimal(38,9)").alias("revenue")).select("month", "c.*", "orders", "units", "revenue")


def publish_report(report: DataFrame, path: str, run_id: str) -> None:
    """Add a run's whole report to the table in ``path``; the greatest run id is the one that counts."""
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)


def published_report(runs: DataFrame) -> DataFrame:
    """The report of the latest run; a run that was started again counts once."""
    latest = runs.select(F.max(F.col("run_id").cast("string"))).scalar()
    return runs.where(F.col("run_id").cast("string") == latest).drop("run_id").distinct()


def product_conversion(product: DataFrame, server_hit: DataFrame, order_item: DataFrame) -> DataFrame:
    """``product_id, looked_visits, carted_visits, cart_rate, orders`` for every catalogue product.

    A visit has put a product in its cart if it did so at or after its first look
    at it.  That only takes the first look and the last cart hit of each visit and
    product, which are found before anything is gathered by product.
    """
    time = F.col("hit_start_date_time")
    visits = (attributed_hits(server_hit).where(F.col("product_id").isNotNull())
              .groupBy("product_id", "visit_id")
              .agg(F.min(F.when(F.col("content_id").startswith("/products/"), time)).alias("looked"),
                   F.max(F.when(F.col("content_id").startswith("/cart"), time)).alias("carted")))
    looks = visits.groupBy("product_id").agg(F.count("looked").alias("looked_visits"),
                                             F.count_if(F.col("carted") >= F.col("looked")).alias("carted_visits"))
    orders = (build_baskets(order_item).select(F.explode("items").alias("product_id"))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return (product.select("product_id").join(looks, "product_id", "left").join(orders, "product_id", "left")
            .select("product_id", zero("looked_visits"), zero("carted_visits"),
                    F.try_divide("carted_visits", "looked_visits").alias("cart_rate"), zero("orders")))
