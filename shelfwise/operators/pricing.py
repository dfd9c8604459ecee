"""Price bands of product categories.

All price-band work starts from *priced lines*: order lines joined to the
catalogue, keeping lines whose product has a real category (not null and not
the text ``NULL``; case and blanks count) and whose price is set and not
zero (negative adjustments stay).  Repeated lines count; quantity and status
are ignored.

Prices are clustered per category in one dimension with the exact k-means of
``shelfwise.operators.kmeans``, on prices held as integer thousandths.  The
report then takes, per category, the cluster with most lines (the cheaper on
ties) and states its bounds and share of the category's lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import half_even_percentage, price_text
from shelfwise.operators import kmeans as km
from shelfwise.session import join_small

PRICE = "decimal(18,3)"
DEFAULT_K = 5
MAX_ROUNDS = 20
SWEEP_KS = tuple(range(2, 10))
MISSING_CATEGORY_TEXT = "NULL"

REPORT_COLUMNS = ("category", "min_price", "max_price", "transactions", "total_transactions", "percentage")


def real_category(c: Column) -> Column:
    """True for a category id that is present: not null and not the text NULL."""
    return c.isNotNull() & (c != F.lit(MISSING_CATEGORY_TEXT))


def distinct_categories(product: DataFrame) -> DataFrame:
    """Distinct category ids of the catalogue, compared exactly."""
    c = F.col("primary_product_category_id")
    return product.where(real_category(c)).select(c.alias("category")).distinct()


def product_categories(product: DataFrame) -> DataFrame:
    """``product_id, category`` for catalogue products with a real category."""
    c = F.col("primary_product_category_id")
    return product.where(real_category(c) & F.col("product_id").isNotNull()).select(
        "product_id", c.alias("category"))


def priced_lines(order_item: DataFrame, product: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``product_id, unit_price, category`` per priced order line, repeats kept,
    plus any ``extra`` order-line columns.

    The catalogue side is broadcast when it is proven small, which also keeps
    a best-selling product from skewing a shuffle join.
    """
    lines = order_item.where(F.col("unit_price").isNotNull() & (F.col("unit_price") != 0)).select(
        "product_id", "unit_price", *extra)
    return join_small(lines, product_categories(product), "product_id").select(
        "product_id", F.col("unit_price").cast(PRICE).alias("unit_price"), "category", *extra)


def price_thousandths(c: Column) -> Column:
    """A decimal(18,3) price as a whole number of thousandths."""
    return (c * 1000).cast("bigint")


def compressed_prices(lines: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """``keys..., f, w``: distinct prices (in thousandths) per group and their line counts."""
    return km.compress(lines, list(keys), [price_thousandths(F.col("unit_price"))])


def _describe(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    thousandth = F.lit(1000)
    return clusters.select(
        *keys, "cluster",
        (F.col("centre")[0] / thousandth).alias("centre"),
        (F.col("fmin")[0] / thousandth).cast(PRICE).alias("min_price"),
        (F.col("fmax")[0] / thousandth).cast(PRICE).alias("max_price"),
        F.col("weight").alias("transactions"),
        "used",
    )


def category_price_clusters(lines: DataFrame, k: int | DataFrame = DEFAULT_K,
                            max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per category and cluster: ``category, cluster, centre,
    min_price, max_price, transactions`` (plus ``used``, the assigning centre
    in thousandths, for reassigning lines).

    ``k`` is a number or a table ``category, k``.
    """
    return price_clusters_by(lines, ["category"], k, max_rounds)


def price_clusters_by(lines: DataFrame, keys: Sequence[str], k: int | DataFrame = DEFAULT_K,
                      max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``category_price_clusters`` for any grouping of the lines, such as
    category and month: one independent clustering per group."""
    keys = list(keys)
    values = compressed_prices(lines, keys).persist()
    try:
        clusters = km.kmeans(values, keys, 1, k, max_rounds)
        return _describe(clusters, keys)
    finally:
        values.unpersist()


def dominant_clusters(clusters: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Per group, the cluster with most lines (the lower-numbered on ties),
    with the group's total line count."""
    keys = list(keys)
    best = F.max_by(F.struct("cluster", "min_price", "max_price", "transactions", "used"),
                    F.struct(F.col("transactions"), -F.col("cluster")))
    return clusters.groupBy(*keys).agg(
        best.alias("b"), F.sum("transactions").alias("total_transactions")
    ).select(*keys, "b.cluster", "b.min_price", "b.max_price", "b.transactions", "b.used",
             "total_transactions")


def price_range_report(clusters: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """The price-band report from a cluster table: one row per group."""
    dom = dominant_clusters(clusters, keys)
    return dom.select(
        *keys, "min_price", "max_price",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("total_transactions").cast("bigint").alias("total_transactions"),
        half_even_percentage(F.col("transactions"), F.col("total_transactions")).alias("percentage"),
    )


def category_price_ranges(order_item: DataFrame, product: DataFrame, k: int | DataFrame = DEFAULT_K,
                          categories: DataFrame | None = None) -> DataFrame:
    """Flagship report: per category, the band holding most priced lines.

    ``categories`` (a one-column ``category`` table) limits the work to some
    categories, as when answering requests.
    """
    if categories is not None:
        # few products belong to the asked categories, so most lines drop out in the first join
        asked = categories.select(F.col("category").alias("primary_product_category_id")).distinct()
        product = join_small(product, asked, "primary_product_category_id", "left_semi")
    return price_range_report(category_price_clusters(priced_lines(order_item, product), k))


def assign_lines(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Attach the cluster number to each priced line."""
    return km.assign(lines, clusters, ["category"], 1, [price_thousandths(F.col("unit_price"))]).drop("f")


def band_lines(lines: DataFrame, report: DataFrame) -> DataFrame:
    """The priced lines that fall in each category's reported band.

    One-dimensional clusters are intervals, so membership is a range test
    against the (small, size-checked) report instead of a reassignment.
    """
    bands = report.select("category", F.col("min_price").alias("lo"), F.col("max_price").alias("hi"))
    joined = join_small(lines, bands, "category")
    return joined.where(F.col("unit_price").between(F.col("lo"), F.col("hi"))).select(
        "category", "product_id", "unit_price")


def assignment_preview(assigned: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines of each category by product id, then price.

    The row-number filter lets Spark keep only n rows per category on each
    partition before the shuffle, so a large category does not gather all
    of its lines in one task.
    """
    order = Window.partitionBy("category").orderBy(F.col("product_id").asc_nulls_first(), "unit_price")
    return (assigned.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= n)
            .select("category", F.col("position").cast("int"), "product_id", "unit_price",
                    F.col("cluster").cast("int")))


def monthly_band_trend(lines: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The dominant price band of each category in each calendar month (UTC)
    of ``order_date``; lines without an order date are left out.

    Each (category, month) is its own clustering, so all months are fitted
    together in the same grouped rounds as the categories alone.
    """
    dated = lines.where(F.col("order_date").isNotNull()).withColumn(
        "month", F.date_format(F.col("order_date"), "yyyy-MM"))
    return price_range_report(price_clusters_by(dated, ["category", "month"], k), ["category", "month"])


def silhouette_by_k(lines: DataFrame, ks: Sequence[int] = SWEEP_KS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Mean silhouette per category and k: ``category, k, clusters, silhouette``."""
    values = compressed_prices(lines).persist()
    try:
        clusters = km.kmeans_sweep(values, ["category"], 1, ks, max_rounds)
        scores = km.group_scores(clusters, ["category", "k"])
        return scores.select("category", F.col("k").cast("int"), "clusters", "silhouette")
    finally:
        values.unpersist()


def elbow_by_k(lines: DataFrame, ks: Sequence[int] = SWEEP_KS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Within-cluster sum of squared price distances per category and k."""
    values = compressed_prices(lines).persist()
    try:
        clusters = km.kmeans_sweep(values, ["category"], 1, ks, max_rounds)
        spread = km.group_scores(clusters, ["category", "k"])
        # prices are clustered in thousandths; the curve is stated in price units
        return spread.select("category", F.col("k").cast("int"),
                             (F.col("wss") / F.lit(1_000_000.0)).alias("wssse"))
    finally:
        values.unpersist()


def optimal_k(scores: DataFrame) -> DataFrame:
    """The k with the best mean silhouette per category, the smaller on ties;
    1 for a category whose prices are all equal, which has one cluster at any k.

    Scores are rounded to 12 places first, so that equal clusterings reached
    for different k compare equal whatever the order of summation.
    """
    best = F.min_by("k", F.struct(-F.round("silhouette", 12), F.col("k")))
    return scores.groupBy("category").agg(
        F.when(F.max("clusters") == 1, F.lit(1)).otherwise(best).cast("int").alias("optimal_k"))


def report_messages(report: DataFrame, topic_suffix: str = "_kmeans") -> DataFrame:
    """One message per report row: topic ``<category>_kmeans``, key the
    category, value the row as JSON with prices as text."""
    return report.select(
        F.concat(F.col("category"), F.lit(topic_suffix)).alias("topic"),
        F.col("category").alias("key"),
        F.to_json(report_struct(report)).alias("value"),
    )


def report_struct(report: DataFrame, percentage_field: str = "percentage") -> Column:
    """The report row as a struct with prices rendered as text."""
    return F.struct(
        F.col("category").alias("category"),
        price_text(F.col("min_price")).alias("min_price"),
        price_text(F.col("max_price")).alias("max_price"),
        F.col("transactions").alias("transactions"),
        F.col("total_transactions").alias("total_transactions"),
        F.col("percentage").alias(percentage_field),
    )


def report_document(report: DataFrame) -> DataFrame:
    """The whole report as one JSON array, ordered by category.

    The report has one row per category, so gathering it into one value is
    bounded by the number of categories, not by sales.
    """
    rows = F.sort_array(F.collect_list(report_struct(report)))
    return report.agg(F.coalesce(F.to_json(rows), F.lit("[]")).alias("report"))


def approximate_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of price per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so a large category costs no shuffle of its lines;
    rank error is at most n / accuracy.
    """
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return lines.groupBy("category").agg(q.alias("q")).select(
        "category", *[F.col("q")[i].cast(PRICE).alias(name)
                      for i, name in enumerate(("p25", "p50", "p75", "p95"))])


def random_seeds(values: DataFrame, k: int, seed: int) -> DataFrame:
    """``category, centre``: up to k distinct prices per category drawn at random.

    The draw depends on the seed and on how rows are partitioned, like the
    random initialisation of the classic k-means job.
    """
    order = Window.partitionBy("category").orderBy(F.rand(seed))
    return (values.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
            .select("category", F.col("f").alias("centre")))


def randomized_price_ranges(lines: DataFrame, k: int = DEFAULT_K, seed: int = 1,
                            max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The price-band report with randomly seeded k-means per category."""
    values = compressed_prices(lines).persist()
    try:
        clusters = km.lloyd(values, random_seeds(values, k, seed), ["category"], 1, max_rounds)
        return price_range_report(_describe(clusters, ["category"]))
    finally:
        values.unpersist()
