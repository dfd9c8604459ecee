"""Visitor profiles from web sessions and page hits.

A *store visit* is a logged-in visit to the web store (``webapp_name`` exactly
``WEBSTORE``; case and blanks count).  Its hits are the ``server_hit`` rows
with its ``visit_id``; repeated hit rows all count and the hit time is not
checked against the visit.

Hits are aggregated per visit before they meet the visits, so the join moves
one row per (visit, value) instead of one per hit, and a visit with a large
share of the hits (an in-store kiosk, say) is collapsed by map-side partial
aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import join_small

STORE_WEBAPP = "WEBSTORE"
VISIT_COLUMNS = ("visit_id", "visitor_id", "webapp_name", "initial_user_agent", "user_agent_id", "user_login_id")


def store_visits(visit: DataFrame, webapp: str = STORE_WEBAPP) -> DataFrame:
    """Logged-in visits to one web app, with six descriptive columns."""
    return visit.where(F.col("user_login_id").isNotNull() & (F.col("webapp_name") == F.lit(webapp))).select(
        *VISIT_COLUMNS)


def attributed_hits(server_hit: DataFrame) -> DataFrame:
    """Hits that carry a visit id."""
    return server_hit.where(F.col("visit_id").isNotNull())


def visit_users(visits: DataFrame) -> DataFrame:
    """``visit_id, user_login_id`` of each visit."""
    return visits.select("visit_id", "user_login_id").distinct()


def agent_platforms(user_agent: DataFrame, platform_type: DataFrame) -> DataFrame:
    """``user_agent_id, platform_name`` for agents whose platform is known."""
    platforms = platform_type.select("platform_type_id", "platform_name")
    return join_small(user_agent.select("user_agent_id", "platform_type_id"), platforms,
                      "platform_type_id").select("user_agent_id", "platform_name")


def visit_platform_counts(visits: DataFrame, user_agent: DataFrame, platform_type: DataFrame) -> DataFrame:
    """The platform of each visit whose agent and platform are both known.

    ``platform_count`` is 1, or 0 when the platform's name is null.  Agent and
    platform ids are keys of their tables, so each visit finds at most one
    platform and no aggregation (hence no shuffle of the visits) is needed;
    the two small dimensions are broadcast after a size check.
    """
    joined = join_small(visits.select("visit_id", "user_login_id", "user_agent_id"),
                        agent_platforms(user_agent, platform_type), "user_agent_id")
    count = F.when(F.col("platform_name").isNull(), 0).otherwise(1).cast("bigint")
    return joined.select("visit_id", "user_login_id", "platform_name", count.alias("platform_count"))


def visit_platform_counts_as_written(visits: DataFrame, user_agent: DataFrame,
                                     platform_type: DataFrame) -> DataFrame:
    """Platform counts when every visit with an agent id is paired with every agent.

    Pairing each visit with all agents gives every such visit the same
    counts: the number of agents per platform name.  Those counts are
    computed once, as a tiny table (one row per platform name), and attached
    to each visit as an array through a scalar subquery, so no visit-by-agent
    pairs are ever formed.
    """
    platforms = platform_type.select("platform_type_id", "platform_name")
    per_name = (user_agent.select("platform_type_id")
                .join(platforms, "platform_type_id")
                .groupBy("platform_name").agg(F.count("platform_name").alias("platform_count")))
    summary = per_name.select(F.collect_list(F.struct("platform_name", "platform_count"))).scalar()
    with_agent = visits.where(F.col("user_agent_id").isNotNull())
    return with_agent.select("visit_id", "user_login_id", F.explode(summary).alias("p")).select(
        "visit_id", "user_login_id", "p.platform_name",
        F.col("p.platform_count").cast("bigint").alias("platform_count"))


def visit_hits(visits: DataFrame, server_hit: DataFrame) -> DataFrame:
    """Hits of the given visits with the visit's login attached."""
    users = visit_users(visits)
    hits = attributed_hits(server_hit).select("visit_id", "product_id", "product_category_id")
    return hits.join(users, "visit_id").select("visit_id", "user_login_id", "product_id",
                                               "product_category_id")


def hit_counts(server_hit: DataFrame, column: str) -> DataFrame:
    """``visit_id, value, hits``: hits per visit and non-null value of ``column``."""
    return (attributed_hits(server_hit).where(F.col(column).isNotNull())
            .groupBy("visit_id", F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("hits")))


def visit_value_counts(visits: DataFrame, server_hit: DataFrame, column: str, count_name: str) -> DataFrame:
    """Hits per store visit and non-null value of ``column``."""
    counts = hit_counts(server_hit, column)
    ids = visits.select("visit_id")
    return counts.join(ids, "visit_id", "left_semi").select(
        "visit_id", F.col("value").alias(column), F.col("hits").alias(count_name))


def visit_category_counts(visits: DataFrame, server_hit: DataFrame) -> DataFrame:
    """Hits per store visit and product category (text as stored)."""
    return visit_value_counts(visits, server_hit, "product_category_id", "category_count")


def visit_product_counts(visits: DataFrame, server_hit: DataFrame) -> DataFrame:
    """Hits per store visit and product."""
    return visit_value_counts(visits, server_hit, "product_id", "product_count")


def visitor_profile(visits: DataFrame, user_agent: DataFrame, platform_type: DataFrame,
                    server_hit: DataFrame) -> DataFrame:
    """Long-form profile: ``visit_id, user_login_id, facet, value, hits``.

    Facets are ``platform`` (from the agent join), ``category`` and
    ``product`` (hit counts).  Hits are scanned once: each hit yields up to
    two (facet, value) rows, which are counted before meeting the visits.
    """
    platform = visit_platform_counts(visits, user_agent, platform_type).select(
        "visit_id", "user_login_id", F.lit("platform").alias("facet"),
        F.col("platform_name").alias("value"), F.col("platform_count").alias("hits"))
    facets = F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("product_category_id").alias("value")),
        F.struct(F.lit("product").alias("facet"), F.col("product_id").alias("value"))))
    counted = (attributed_hits(server_hit).select("visit_id", facets.alias("fv"))
               .where(F.col("fv.value").isNotNull())
               .groupBy("visit_id", "fv.facet", "fv.value").agg(F.count(F.lit(1)).alias("hits")))
    hits = counted.join(visit_users(visits), "visit_id").select(
        "visit_id", "user_login_id", "facet", "value", "hits")
    return platform.unionByName(hits)


def approx_category_visitors(visits: DataFrame, server_hit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct logged-in users per product category.

    Hits are first reduced to distinct (visit, category) pairs, then joined
    to the visits' logins; HyperLogLog++ sketches (relative error ``rsd``)
    merge map-side, so no category gathers its users in one place.
    """
    pairs = (attributed_hits(server_hit).where(F.col("product_category_id").isNotNull())
             .select("visit_id", "product_category_id").distinct())
    with_user = pairs.join(visit_users(visits), "visit_id")
    return with_user.groupBy("product_category_id").agg(
        F.approx_count_distinct("user_login_id", rsd).alias("approx_users"))
