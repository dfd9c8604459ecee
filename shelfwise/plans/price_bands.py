"""Price-band jobs over the order lines and the catalogue.

Each function takes a session and the folder holding the store's tables and
returns a DataFrame; ``category_price_range_batch`` is the nightly report,
the others are its parts, its variants and its exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import pricing
from shelfwise.session import cut_lineage
from shelfwise.sources.history import latest_optimal_k
from shelfwise.sources.tables import load_table

DEFAULT_RUN_ID = "manual"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return pricing.priced_lines(load_table(spark, tables, "order_item"), load_table(spark, tables, "product"))


def priced_category_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Priced order lines with their product's category: the input of all band work."""
    return _lines(spark, tables)


def distinct_categories(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue's category ids, without missing ones."""
    return pricing.distinct_categories(load_table(spark, tables, "product"))


def category_transaction_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Priced order lines per category."""
    return _lines(spark, tables).groupBy("category").agg(F.count(F.lit(1)).alias("transactions"))


def category_price_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest and highest selling price per category."""
    return _lines(spark, tables).groupBy("category").agg(
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))


def category_price_clusters(spark: SparkSession, tables: str, k: int = pricing.DEFAULT_K) -> DataFrame:
    """Up to k price clusters per category, each with centre, bounds and size."""
    clusters = pricing.category_price_clusters(_lines(spark, tables), k)
    return clusters.select("category", "cluster", "centre", "min_price", "max_price",
                           F.col("transactions").cast("bigint"))


def category_price_range_batch(spark: SparkSession, tables: str, k: int = pricing.DEFAULT_K) -> DataFrame:
    """Per category, the price band (largest cluster) holding most priced sales."""
    clusters = pricing.category_price_clusters(_lines(spark, tables), k)
    return pricing.price_range_report(clusters)


def dominant_band_lines(spark: SparkSession, tables: str, k: int = pricing.DEFAULT_K) -> DataFrame:
    """The priced lines inside each category's dominant price cluster."""
    lines = _lines(spark, tables)
    report = cut_lineage(pricing.price_range_report(pricing.category_price_clusters(lines, k)))
    return pricing.band_lines(lines, report)


def cluster_assignment_preview(spark: SparkSession, tables: str, k: int = pricing.DEFAULT_K,
                               n: int = 20) -> DataFrame:
    """The first twenty cluster assignments of each category by product id."""
    lines = _lines(spark, tables)
    clusters = pricing.category_price_clusters(lines, k)
    return pricing.assignment_preview(pricing.assign_lines(lines, clusters), n)


def category_silhouette_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Mean silhouette of every category's price clustering for k = 2..9."""
    return pricing.silhouette_by_k(_lines(spark, tables))


def category_elbow_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Within-cluster sum of squares of every category's clustering for k = 2..9."""
    return pricing.elbow_by_k(_lines(spark, tables))


def category_optimal_k(spark: SparkSession, tables: str) -> DataFrame:
    """``category, optimal_k``: the number of bands that best separates each category."""
    return pricing.optimal_k(pricing.silhouette_by_k(_lines(spark, tables)))


def category_optimal_k_batch(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The chosen number of bands per category, tagged with the run id for the k history."""
    return category_optimal_k(spark, tables).withColumn("run_id", F.lit(run_id))


def category_price_range_chosen_k(spark: SparkSession, tables: str) -> DataFrame:
    """The price-band report with each category clustered at its own chosen k."""
    lines = _lines(spark, tables)
    ks = cut_lineage(category_optimal_k(spark, tables).select("category", F.col("optimal_k").alias("k")))
    return pricing.price_range_report(pricing.category_price_clusters(lines, ks))


def category_price_range_randomized(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """The report with randomly seeded k-means per category, as a classic k-means job would give."""
    return pricing.randomized_price_ranges(_lines(spark, tables), seed=seed)


def category_price_range_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One outgoing message per category with its report row as JSON."""
    return pricing.report_messages(category_price_range_batch(spark, tables))


def price_range_report_document(spark: SparkSession, tables: str) -> DataFrame:
    """The whole report as one JSON array document."""
    return pricing.report_document(category_price_range_batch(spark, tables))


def category_band_trend(spark: SparkSession, tables: str, k: int = pricing.DEFAULT_K) -> DataFrame:
    """The dominant price band of each category per month of order date, to
    see bands move over time."""
    lines = pricing.priced_lines(load_table(spark, tables, "order_item"), load_table(spark, tables, "product"),
                                 extra=["order_date"])
    return pricing.monthly_band_trend(lines, k)


def approx_category_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate price quartiles and 95th percentile per category."""
    return pricing.approximate_quantiles(_lines(spark, tables))


def optimal_k_history_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Each category's latest chosen number of price bands, from the appended history."""
    return latest_optimal_k(load_table(spark, tables, "optimal_k_history"))


# Reference SQL (DuckDB, tables as views under their own names) for the jobs above.

PRICED_CATEGORY_LINES_SQL = """
SELECT o.product_id, CAST(o.unit_price AS DECIMAL(18,3)) AS unit_price, p.primary_product_category_id AS category
FROM order_item o JOIN product p ON p.product_id = o.product_id
WHERE p.primary_product_category_id IS NOT NULL AND p.primary_product_category_id <> 'NULL'
  AND o.unit_price IS NOT NULL AND o.unit_price <> 0
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT primary_product_category_id AS category FROM product
WHERE primary_product_category_id IS NOT NULL AND primary_product_category_id <> 'NULL'
"""

CATEGORY_TRANSACTION_COUNTS_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS transactions FROM (""" + PRICED_CATEGORY_LINES_SQL + """)
GROUP BY category
"""

CATEGORY_PRICE_EXTENT_SQL = """
SELECT category, min(unit_price) AS min_price, max(unit_price) AS max_price FROM (""" + PRICED_CATEGORY_LINES_SQL + """)
GROUP BY category
"""

OPTIMAL_K_LATEST_SQL = """
SELECT category, min(optimal_k) AS optimal_k, run_id FROM optimal_k_history h
WHERE run_id = (SELECT max(run_id) FROM optimal_k_history o WHERE o.category = h.category)
GROUP BY category, run_id
"""
