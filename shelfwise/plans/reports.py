"""Reports for the people who run the store: sales, conversion of products, and who its visitors are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import identity, sales
from shelfwise.session import scratch_path
from shelfwise.sources.tables import load_table


def category_sales_report(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Orders, units and revenue by month and category, published in ``path`` in place of earlier figures."""
    path = path or scratch_path(spark, "category-sales")
    report = sales.category_sales(load_table(spark, tables, "order_item"), load_table(spark, tables, "product"))
    sales.publish_report(report, path, dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ"))
    return sales.published_report(spark.read.parquet(path))


def product_conversion_report(spark: SparkSession, tables: str) -> DataFrame:
    """Visits that look at each product, those that put it in the cart, and the orders that hold it."""
    return sales.product_conversion(*(load_table(spark, tables, t) for t in ("product", "server_hit", "order_item")))


def visitor_identity_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The person behind each visit, by the browsers and logins that visits link."""
    return identity.visit_persons(load_table(spark, tables, "visit"))


# Reference SQL (DuckDB, tables as views under their own names) for the jobs above.

CATEGORY_SALES_SQL = """
WITH latest AS (
  SELECT * FROM order_item QUALIFY row_number() OVER (PARTITION BY order_id, order_item_seq_id
    ORDER BY created_stamp DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, item_description DESC NULLS LAST, status_id DESC NULLS LAST,
             order_date DESC NULLS LAST) = 1),
sold AS (
  SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, l.order_id,
         coalesce(p.primary_product_category_id, 'NULL') AS category,
         coalesce(l.quantity, 0) AS units, coalesce(l.quantity, 0) * coalesce(l.unit_price, 0) AS revenue
  FROM latest l LEFT JOIN product p ON p.product_id = l.product_id
  WHERE l.order_date IS NOT NULL AND coalesce(l.status_id, '') NOT IN ('ITEM_CANCELLED', 'ITEM_REJECTED'))
SELECT month, category, false AS is_total, count(DISTINCT order_id) AS orders, sum(units) AS units, sum(revenue) AS revenue
FROM sold GROUP BY month, category
UNION ALL
SELECT month, 'ALL', true, count(DISTINCT order_id), sum(units), sum(revenue) FROM sold GROUP BY month
"""

PRODUCT_CONVERSION_SQL = """
WITH looks AS (
  SELECT product_id, visit_id, min(hit_start_date_time) AS first_look FROM server_hit
  WHERE visit_id IS NOT NULL AND product_id IS NOT NULL AND starts_with(content_id, '/products/') GROUP BY ALL),
looked AS (
  SELECT product_id, count(*) AS looked_visits, count(*) FILTER (EXISTS (
    SELECT 1 FROM server_hit h WHERE h.product_id = looks.product_id AND h.visit_id = looks.visit_id
      AND starts_with(h.content_id, '/cart') AND h.hit_start_date_time >= first_look)) AS carted_visits
  FROM looks GROUP BY product_id),
bought AS (SELECT product_id, count(DISTINCT order_id) AS orders FROM order_item GROUP BY product_id)
SELECT p.product_id, coalesce(looked_visits, 0), coalesce(carted_visits, 0),
       CAST(carted_visits AS DOUBLE) / looked_visits AS cart_rate, coalesce(orders, 0)
FROM product p LEFT JOIN looked USING (product_id) LEFT JOIN bought USING (product_id)
"""

VISITOR_IDENTITY_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT a.user_login_id AS x, b.user_login_id AS y FROM visit a JOIN visit b ON a.visitor_id = b.visitor_id
  WHERE a.user_login_id IS NOT NULL AND b.user_login_id IS NOT NULL),
reach(x, y) AS (
  SELECT user_login_id, user_login_id FROM visit WHERE user_login_id IS NOT NULL
  UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y),
logins AS (SELECT x AS login, min(y) AS person FROM reach GROUP BY x),
browsers AS (
  SELECT visitor_id, min(person) AS person FROM visit JOIN logins ON login = user_login_id
  WHERE visitor_id IS NOT NULL GROUP BY visitor_id),
firsts AS (SELECT person, min(visitor_id) AS visitor FROM browsers GROUP BY person)
SELECT v.visit_id, coalesce(l.person, b.person) AS person_login,
       CASE WHEN coalesce(l.person, b.person) IS NULL THEN v.visitor_id ELSE f.visitor END AS person_visitor
FROM visit v LEFT JOIN logins l ON l.login = v.user_login_id LEFT JOIN browsers b ON b.visitor_id = v.visitor_id
LEFT JOIN firsts f ON f.person = coalesce(l.person, b.person)
"""
