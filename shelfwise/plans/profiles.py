"""Visitor-profile jobs over visits, agents, platforms and page hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import profiles as pr
from shelfwise.session import scratch_path
from shelfwise.sources.tables import load_table, published, stream_table
from shelfwise.streaming import trending, visit_sessions


def _visits(spark: SparkSession, tables: str) -> DataFrame:
    return pr.store_visits(load_table(spark, tables, "visit"))


def store_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Logged-in visits to the web store."""
    return _visits(spark, tables)


def visit_platform_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The platform each logged-in store visit came from."""
    return pr.visit_platform_counts(_visits(spark, tables), load_table(spark, tables, "user_agent"),
                                    load_table(spark, tables, "platform_type"))


def visit_platform_counts_as_written(spark: SparkSession, tables: str) -> DataFrame:
    """Platform counts with the legacy pairing of every visit with every agent."""
    return pr.visit_platform_counts_as_written(
        _visits(spark, tables), load_table(spark, tables, "user_agent"),
        load_table(spark, tables, "platform_type"))


def login_visit_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Page hits of logged-in store visits with the login attached."""
    return pr.visit_hits(_visits(spark, tables), load_table(spark, tables, "server_hit"))


def visit_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per store visit and product category."""
    return pr.visit_category_counts(_visits(spark, tables), load_table(spark, tables, "server_hit"))


def visit_product_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hits per store visit and product."""
    return pr.visit_product_counts(_visits(spark, tables), load_table(spark, tables, "server_hit"))


def visitor_profile_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Platform, category and product profile of every store visit, in long form."""
    return pr.visitor_profile(_visits(spark, tables), load_table(spark, tables, "user_agent"),
                              load_table(spark, tables, "platform_type"),
                              load_table(spark, tables, "server_hit"))


def approx_category_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct logged-in shoppers per product category."""
    return pr.approx_category_visitors(_visits(spark, tables), load_table(spark, tables, "server_hit"))


def trending_products_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Follow the hits as a stream until all are read; the daily top ten it has published."""
    base = scratch_path(spark, "trending")
    query = trending.start_trending_stream(stream_table(spark, tables, "server_hit", trending.HIT_SCHEMA),
                                           f"{base}/counts", f"{base}/ranking", f"{base}/checkpoint")
    query.awaitTermination()
    ranking = published(spark, f"{base}/ranking", trending.RANKING_SCHEMA)
    return ranking.select("day", "rank", "product_id", "visits")


def visit_session_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Follow the hits as a stream until all are read; the sessions of each visit."""
    base = scratch_path(spark, "sessions")
    query = visit_sessions.start_session_stream(stream_table(spark, tables, "server_hit", trending.HIT_SCHEMA),
                                                f"{base}/half_hours", f"{base}/checkpoint")
    query.awaitTermination()
    log = published(spark, f"{base}/half_hours", visit_sessions.LOG_SCHEMA)
    return visit_sessions.join_half_hours(visit_sessions.current_half_hours(log))


# Reference SQL (DuckDB, tables as views under their own names) for the jobs above.

STORE_VISITS_SQL = """
SELECT visit_id, visitor_id, webapp_name, initial_user_agent, user_agent_id, user_login_id
FROM visit WHERE user_login_id IS NOT NULL AND webapp_name = 'WEBSTORE'
"""

VISIT_PLATFORM_COUNTS_SQL = """
SELECT v.visit_id, v.user_login_id, p.platform_name,
       CAST(CASE WHEN p.platform_name IS NULL THEN 0 ELSE 1 END AS BIGINT) AS platform_count
FROM visit v JOIN user_agent a ON a.user_agent_id = v.user_agent_id
JOIN platform_type p ON p.platform_type_id = a.platform_type_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE'
"""

VISIT_PLATFORM_COUNTS_AS_WRITTEN_SQL = """
SELECT v.visit_id, v.user_login_id, p.platform_name, CAST(count(p.platform_name) AS BIGINT) AS platform_count
FROM visit v CROSS JOIN user_agent a JOIN platform_type p ON p.platform_type_id = a.platform_type_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE' AND v.user_agent_id IS NOT NULL
GROUP BY v.visit_id, v.user_login_id, p.platform_name
"""

LOGIN_VISIT_HITS_SQL = """
SELECT h.visit_id, v.user_login_id, h.product_id, h.product_category_id
FROM server_hit h JOIN visit v ON v.visit_id = h.visit_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE'
"""

VISIT_CATEGORY_COUNTS_SQL = """
SELECT h.visit_id, h.product_category_id, CAST(count(*) AS BIGINT) AS category_count
FROM server_hit h JOIN visit v ON v.visit_id = h.visit_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE' AND h.product_category_id IS NOT NULL
GROUP BY h.visit_id, h.product_category_id
"""

VISIT_PRODUCT_COUNTS_SQL = """
SELECT h.visit_id, h.product_id, CAST(count(*) AS BIGINT) AS product_count
FROM server_hit h JOIN visit v ON v.visit_id = h.visit_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE' AND h.product_id IS NOT NULL
GROUP BY h.visit_id, h.product_id
"""

VISITOR_PROFILE_SQL = """
WITH sv AS (SELECT * FROM visit WHERE user_login_id IS NOT NULL AND webapp_name = 'WEBSTORE')
SELECT visit_id, user_login_id, facet, value, hits FROM (
  SELECT v.visit_id, v.user_login_id, 'platform' AS facet, p.platform_name AS value,
         CAST(CASE WHEN p.platform_name IS NULL THEN 0 ELSE 1 END AS BIGINT) AS hits
  FROM sv v JOIN user_agent a ON a.user_agent_id = v.user_agent_id
  JOIN platform_type p ON p.platform_type_id = a.platform_type_id
  UNION ALL
  SELECT h.visit_id, v.user_login_id, 'category', h.product_category_id, CAST(count(*) AS BIGINT)
  FROM server_hit h JOIN sv v ON v.visit_id = h.visit_id WHERE h.product_category_id IS NOT NULL
  GROUP BY h.visit_id, v.user_login_id, h.product_category_id
  UNION ALL
  SELECT h.visit_id, v.user_login_id, 'product', h.product_id, CAST(count(*) AS BIGINT)
  FROM server_hit h JOIN sv v ON v.visit_id = h.visit_id WHERE h.product_id IS NOT NULL
  GROUP BY h.visit_id, v.user_login_id, h.product_id)
"""

TRENDING_PRODUCTS_SQL = """
SELECT day, CAST(place AS INTEGER) AS rank, product_id, visits FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits DESC, product_id) AS place FROM (
    SELECT CAST(hit_start_date_time AT TIME ZONE 'UTC' AS DATE) AS day, product_id, count(DISTINCT visit_id) AS visits
    FROM server_hit WHERE visit_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2))
WHERE place <= 10
"""

VISIT_SESSIONS_SQL = """
WITH hits AS (SELECT DISTINCT * FROM server_hit WHERE visit_id IS NOT NULL),
gaps AS (
  SELECT visit_id, hit_start_date_time AS time, product_id,
         hit_start_date_time - lag(hit_start_date_time) OVER (PARTITION BY visit_id ORDER BY hit_start_date_time) AS idle
  FROM hits),
numbered AS (
  SELECT *, sum(CASE WHEN idle < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY visit_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps)
SELECT visit_id, min(time) AS session_start, max(time) AS session_end, count(*) AS hits, count(DISTINCT product_id) AS products
FROM numbered GROUP BY visit_id, session
"""
