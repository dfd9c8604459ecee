"""Recommendations for shoppers, and how often recommendations come true.

A shopper is recommended what is bought with the products they looked at.  The
backtest derives recommendations from earlier orders and holds them against later
ones, beside the plain advice to buy a bestseller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import join_small


def basket_counts(lines: DataFrame) -> DataFrame:
    """``product_id, baskets``: the orders that hold each product."""
    held = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    return held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))


def recommend_to_shoppers(viewed: DataFrame, pairs: DataFrame, catalogue: DataFrame, lines: DataFrame,
                          most: int = 10) -> DataFrame:
    """``user_login_id, rank, product_id, matches``: up to ``most`` products for every shopper.

    ``viewed`` has ``user_login_id, product_id`` rows, ``pairs`` the also-bought
    pairs.  ``matches`` counts the viewed products that a candidate is bought
    with; ties go to the product in more baskets of ``lines``, then to the lower id.
    Candidates are counted before the tops are chosen, so a shopper who viewed
    very many products is spread over tasks.
    """
    seen = viewed.where("user_login_id is not null and product_id is not null").select("user_login_id", "product_id").distinct()
    offered = pairs.join(catalogue.select(F.col("product_id").alias("recommended_product_id")), "recommended_product_id", "left_semi")
    candidates = (seen.join(offered, "product_id").groupBy("user_login_id", F.col("recommended_product_id").alias("product_id"))
                  .agg(F.count(F.lit(1)).alias("matches")).join(seen, ["user_login_id", "product_id"], "left_anti"))
    order = Window.partitionBy("user_login_id").orderBy(F.desc("matches"), F.desc("baskets"), F.asc("product_id"))
    return (candidates.join(basket_counts(lines), "product_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most).select("user_login_id", "rank", "product_id", "matches"))


def split_by_time(lines: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Lines of orders placed before and from ``cutoff`` on; an order's time is its earliest one."""
    placed = lines.groupBy("order_id").agg(F.min("order_date").alias("placed")).where("placed is not null")
    before = F.col("placed") < F.lit(cutoff).cast("timestamp")
    timed = lines.select("order_id", "product_id").join(placed, "order_id")
    return tuple(timed.where(part).select("order_id", "product_id") for part in (before, ~before))


def backtest(partners: DataFrame, train_baskets: DataFrame, test_baskets: DataFrame) -> DataFrame:
    """How often test baskets that hold a product hold one recommended for it, and how often a bestseller.

    ``partners`` has ``item, partner`` rows.  Products are ranked once by their
    training baskets.  The bestsellers for a product are the first ranks but its
    own, so a basket holds one when the best rank among its other products is high
    enough; no product is paired with its bestsellers.
    """
    recommended = partners.groupBy("item").agg(F.count(F.lit(1)).alias("recommended"))
    longest = recommended.agg(F.max("recommended")).first()[0] or 0
    by_sales = [F.desc("held"), F.asc("item")]
    # no product has more bestsellers than the longest list of recommendations
    sellers = (train_baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
               .orderBy(*by_sales).limit(longest + 1)
               .select("item", F.row_number().over(Window.orderBy(*by_sales)).alias("place")))
    lines = test_baskets.where("n_items > 1").select("order_id", F.explode("items").alias("item"))
    best = join_small(lines, sellers, "item", rows=longest + 1).groupBy("order_id").agg(
        F.slice(F.sort_array(F.collect_list("place")), 1, 2).alias("best"))
    tested = (lines.join(recommended, "item").join(best, "order_id", "left")
              .join(sellers, "item", "left").withColumn("place", F.coalesce("place", F.lit(longest + 2))))
    other = F.when(F.get("best", F.lit(0)) == F.col("place"), F.get("best", F.lit(1))).otherwise(F.get("best", F.lit(0)))
    reach = F.col("recommended") + (F.col("place") <= F.col("recommended")).cast("int")
    popular = tested.groupBy("item").agg(F.count(F.lit(1)).alias("test_baskets"),
                                         F.count(F.when(other <= reach, 1)).alias("popular_hits"))
    partner_lines = lines.select("order_id", F.col("item").alias("partner"))
    hits = (lines.join(partners, "item").join(partner_lines, ["order_id", "partner"], "left_semi")
            .select("order_id", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("hits")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    joined = recommended.join(popular, "item", "left").join(hits, "item", "left")
    return joined.select(F.col("item").alias("product_id"), "recommended", zero("test_baskets").alias("test_baskets"),
                         zero("hits").alias("hits"), (zero("hits") / F.col("test_baskets")).alias("hit_rate"),
                         zero("popular_hits").alias("popular_hits"))
