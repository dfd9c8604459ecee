"""Basket-mining jobs over the order lines and the catalogue.

``also_bought_batch`` is the nightly job: baskets of product ids, frequent
pairs, and for every catalogue product the products bought with it.  The
other jobs expose its parts (baskets, itemsets, rules, top lists), its
exports (recommendation pairs, the association table rows) and the
name-based variant that merges products sharing a name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import baskets as bk
from shelfwise.operators import shopper_picks as picks
from shelfwise.plans import profiles
from shelfwise.session import cut_lineage, default_parallelism, join_small
from shelfwise.sources.tables import load_table


@dataclass
class Mined:
    """Baskets, their count and the checkpointed frequent itemsets."""

    baskets: DataFrame
    n_baskets: int
    itemsets: DataFrame


def mine(baskets: DataFrame, min_support: float = bk.DEFAULT_MIN_SUPPORT) -> Mined:
    """Fit FP-growth once and keep its itemsets, so later steps reuse them."""
    baskets = baskets.persist()
    n = baskets.count()
    parts = max(default_parallelism(baskets.sparkSession), 1)
    model = bk.fit_fpgrowth(baskets, min_support, num_partitions=parts)
    itemsets = cut_lineage(bk.frequent_itemsets(model))
    return Mined(baskets, n, itemsets)


def _order_baskets(spark: SparkSession, tables: str) -> DataFrame:
    return bk.build_baskets(load_table(spark, tables, "order_item").select("order_id", "product_id"))


def order_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """One basket per order: its distinct products, sorted."""
    return _order_baskets(spark, tables)


def frequent_itemsets(spark: SparkSession, tables: str,
                      min_support: float = bk.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every frequent product itemset with the number of baskets holding it."""
    return mine(_order_baskets(spark, tables), min_support).itemsets


def association_rules(spark: SparkSession, tables: str,
                      min_support: float = bk.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Rules between products with confidence, lift and support."""
    m = mine(_order_baskets(spark, tables), min_support)
    return bk.association_rules(m.itemsets, m.n_baskets)


def top_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent product itemsets."""
    return bk.top_itemsets(frequent_itemsets(spark, tables))


def top_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The ten rules with the highest confidence."""
    return bk.top_rules(association_rules(spark, tables))


def complete_baskets(spark: SparkSession, tables: str,
                     min_support: float = bk.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """For every basket, the products the rules suggest adding."""
    m = mine(_order_baskets(spark, tables), min_support)
    rules = cut_lineage(bk.association_rules(m.itemsets, m.n_baskets))
    return bk.complete_baskets(m.baskets, rules)


def also_bought_batch(spark: SparkSession, tables: str,
                      min_support: float = bk.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """For every catalogue product, the products frequently bought with it."""
    m = mine(_order_baskets(spark, tables), min_support)
    return bk.also_bought(m.itemsets, load_table(spark, tables, "product"))


def products_with_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue products that have at least one also-bought product."""
    return bk.nonempty_predictions(also_bought_batch(spark, tables))


def recommendation_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """One row per product and recommended product."""
    return bk.recommendation_pairs(also_bought_batch(spark, tables))


def product_assoc_append(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Rows to append to the product association table, stamped ``as_of``
    (the time of the run when not given)."""
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return bk.product_assoc_rows(recommendation_pairs(spark, tables), stamp)


def pairs_as_of(spark: SparkSession, tables: str, as_of: str) -> DataFrame:
    """Also-bought pairs from the order lines recorded up to ``as_of``."""
    lines = load_table(spark, tables, "order_item").where(F.col("created_stamp") <= F.lit(as_of).cast("timestamp"))
    m = mine(bk.build_baskets(lines.select("order_id", "product_id")))
    return bk.recommendation_pairs(bk.also_bought(m.itemsets, load_table(spark, tables, "product")))


def product_assoc_sync(spark: SparkSession, tables: str, last_run: str = "2025-10-01T00:00:00Z",
                       this_run: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Also-bought pairs to add to the association table, and pairs to end, since the last run."""
    return bk.changed_pairs(pairs_as_of(spark, tables, last_run), pairs_as_of(spark, tables, this_run))


def also_bought_backtest(spark: SparkSession, tables: str, cutoff: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """How often recommendations from orders before ``cutoff`` come true after it, beside bestsellers."""
    lines = load_table(spark, tables, "order_item").select("order_id", "product_id", "order_date")
    train, test = (bk.build_baskets(part) for part in picks.split_by_time(lines, cutoff))
    m = mine(train)
    return picks.backtest(bk.pair_partners(m.itemsets), m.baskets, test)


def shopper_recommendation_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Up to ten products for every logged-in shopper, from what is bought with those they looked at."""
    lines = load_table(spark, tables, "order_item")
    return picks.recommend_to_shoppers(profiles.login_visit_hits(spark, tables), recommendation_pairs(spark, tables),
                                       load_table(spark, tables, "product"), lines)


def named_basket_lines(order_item: DataFrame, product: DataFrame) -> DataFrame:
    """``order_id, item``: order lines named by their product's name, null names dropped."""
    names = product.where(F.col("product_name").isNotNull()).select("product_id", "product_name")
    joined = join_small(order_item.select("order_id", "product_id"), names, "product_id")
    return joined.select("order_id", F.col("product_name").alias("item"))


def named_basket_itemset_batch(spark: SparkSession, tables: str,
                               min_support: float = bk.DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets of product names: products sharing a name are one item."""
    lines = named_basket_lines(load_table(spark, tables, "order_item"), load_table(spark, tables, "product"))
    baskets = bk.build_baskets(lines, "order_id", "item")
    return mine(baskets, min_support).itemsets


# Reference SQL (DuckDB) for the baskets and the also-bought lists.

ORDER_BASKETS_SQL = """
SELECT order_id, items, CAST(len(items) AS INTEGER) AS n_items FROM (
  SELECT order_id,
         list_sort(list_distinct(coalesce(list(product_id) FILTER (WHERE product_id IS NOT NULL), []))) AS items
  FROM order_item GROUP BY order_id)
"""

ALSO_BOUGHT_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_item WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM order_item),
pairs AS (
  SELECT a.product_id AS item, b.product_id AS partner FROM lines a JOIN lines b
    ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= (SELECT ceil(0.001 * n) FROM n))
SELECT [p.product_id] AS items,
       coalesce(list_sort(list(pairs.partner) FILTER (WHERE pairs.partner IS NOT NULL)), []) AS prediction
FROM product p LEFT JOIN pairs ON pairs.item = p.product_id
WHERE p.product_id IS NOT NULL
GROUP BY p.product_id
"""

RECOMMENDATION_PAIRS_SQL = """
SELECT items[1] AS product_id, unnest(prediction) AS recommended_product_id
FROM (""" + ALSO_BOUGHT_SQL + """)
"""

PRODUCTS_WITH_RECOMMENDATIONS_SQL = """
SELECT items, prediction FROM (""" + ALSO_BOUGHT_SQL + """) WHERE len(prediction) > 0
"""

# Reference SQL (DuckDB): pairs in at least a thousandth of the baskets, from lines recorded up to a time.
PRODUCT_ASSOC_SYNC_SQL = """
WITH runs AS (SELECT * FROM (VALUES ('expire', TIMESTAMPTZ '2025-10-01 00:00:00+00'), ('add', TIMESTAMPTZ '2026-01-01 00:00:00+00')) t(action, run)),
lines AS (SELECT DISTINCT action, order_id, product_id FROM order_item JOIN runs ON created_stamp <= run),
n AS (SELECT action, count(DISTINCT order_id) AS n FROM lines GROUP BY action),
pairs AS (
  SELECT a.action, a.product_id, b.product_id AS recommended_product_id
  FROM lines a JOIN lines b ON a.action = b.action AND a.order_id = b.order_id AND a.product_id <> b.product_id
  JOIN n ON n.action = a.action SEMI JOIN product p ON p.product_id = a.product_id
  GROUP BY 1, 2, 3 HAVING count(*) >= ceil(0.001 * any_value(n.n)))
SELECT product_id, recommended_product_id, min(action) AS action FROM pairs GROUP BY 1, 2 HAVING count(*) = 1
"""

# Reference SQL (DuckDB): every product is listed with all its bestsellers.
ALSO_BOUGHT_BACKTEST_SQL = """
WITH placed AS (SELECT order_id, min(order_date) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS late FROM order_item
                GROUP BY order_id HAVING min(order_date) IS NOT NULL),
lines AS (SELECT DISTINCT order_id, product_id AS a, late FROM order_item JOIN placed USING (order_id) WHERE product_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM placed WHERE NOT late),
pairs AS (SELECT x.a, y.a AS b FROM lines x JOIN lines y ON x.order_id = y.order_id AND x.a <> y.a WHERE NOT x.late
          GROUP BY 1, 2 HAVING count(*) >= (SELECT ceil(0.001 * n) FROM n)),
sizes AS (SELECT a, count(*) AS recommended FROM pairs GROUP BY a),
held AS (SELECT a AS b, count(*) AS held FROM lines WHERE NOT late GROUP BY a),
best AS (SELECT a, b FROM (SELECT a, b, recommended, row_number() OVER (PARTITION BY a ORDER BY held DESC, b) AS place
                           FROM sizes JOIN held ON a <> b) WHERE place <= recommended),
tests AS (SELECT x.a, x.order_id, max(CASE WHEN p.b IS NULL THEN 0 ELSE 1 END) AS hit, max(CASE WHEN t.b IS NULL THEN 0 ELSE 1 END) AS popular
          FROM lines x JOIN lines y ON x.order_id = y.order_id AND x.a <> y.a JOIN sizes ON sizes.a = x.a
          LEFT JOIN pairs p ON p.a = x.a AND p.b = y.a LEFT JOIN best t ON t.a = x.a AND t.b = y.a
          WHERE x.late GROUP BY 1, 2)
SELECT s.a AS product_id, recommended, count(order_id) AS test_baskets, CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits,
       sum(hit) / nullif(count(order_id), 0) AS hit_rate, CAST(coalesce(sum(popular), 0) AS BIGINT) AS popular_hits
FROM sizes s LEFT JOIN tests t ON t.a = s.a GROUP BY 1, 2
"""

SHOPPER_RECOMMENDATION_SQL = """
WITH pairs AS (""" + RECOMMENDATION_PAIRS_SQL + """),
seen AS (SELECT DISTINCT v.user_login_id, h.product_id FROM server_hit h JOIN visit v ON v.visit_id = h.visit_id
         WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE' AND h.product_id IS NOT NULL),
held AS (SELECT product_id, count(DISTINCT order_id) AS baskets FROM order_item GROUP BY product_id),
candidates AS (SELECT s.user_login_id, p.recommended_product_id AS product_id, count(*) AS matches
               FROM seen s JOIN pairs p ON p.product_id = s.product_id GROUP BY 1, 2)
SELECT user_login_id, CAST(place AS INTEGER) AS rank, product_id, matches FROM (
  SELECT c.*, row_number() OVER (PARTITION BY user_login_id ORDER BY matches DESC, baskets DESC, product_id) AS place
  FROM candidates c JOIN held USING (product_id) SEMI JOIN product p ON p.product_id = c.product_id
  ANTI JOIN seen s ON s.user_login_id = c.user_login_id AND s.product_id = c.product_id)
WHERE place <= 10
"""
