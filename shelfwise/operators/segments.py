"""Shopper segments from the offer history.

Shoppers are clustered on unscaled attributes (store chain, offer, market,
repeat trips and how common their offer date is) with the exact k-means of
``shelfwise.operators.kmeans``: k = 6, at most 10 rounds.  Rows are first
compressed to distinct attribute vectors, so the rounds cost the number of
distinct vectors; the final labels are attached to each shopper by a
broadcast of the (at most six) centres, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_label
from shelfwise.operators import kmeans as km
from shelfwise.session import cut_lineage

SEGMENT_K = 6
SEGMENT_ROUNDS = 10
SEGMENT_FEATURES = ("chain", "offer", "market", "repeattrips", "date_rank")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projects to ``cols`` and drops rows holding a null in any of them."""
    return df.select(*cols).na.drop(how="any")


def offer_date_index(history: DataFrame) -> DataFrame:
    """``label, shoppers, date_rank``: offer dates ranked by how many rows hold
    them, most common first, ties by the label.

    There is one row per distinct date, so ranking the counted dates in a
    single window is bounded by the number of days, not by shoppers.
    """
    counted = (history.where(F.col("offerdate").isNotNull())
               .groupBy(date_label(F.col("offerdate")).alias("label"))
               .agg(F.count(F.lit(1)).alias("shoppers")))
    order = Window.orderBy(F.desc("shoppers"), F.asc("label"))
    return counted.withColumn("date_rank", (F.row_number().over(order) - 1).cast("int"))


def with_date_rank(history: DataFrame) -> DataFrame:
    """Adds ``date_rank`` computed over the given rows."""
    index = offer_date_index(history).select("label", "date_rank")
    labelled = history.withColumn("label", date_label(F.col("offerdate")))
    # one row per calendar day: bounded whatever the number of shoppers
    return labelled.join(F.broadcast(index), "label", "left").drop("label")


def segment(rows: DataFrame, features: Sequence[str], k: int = SEGMENT_K,
            max_rounds: int = SEGMENT_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Cluster ``rows`` on ``features``; returns (``id, cluster`` per row, cluster table).

    The cluster table has ``cluster, centre, weight`` with centres as arrays
    in feature order.
    """
    features = list(features)
    rows = rows.withColumn("_g", F.lit(0))
    values = km.compress(rows, ["_g"], features).persist()
    try:
        clusters = km.kmeans(values, ["_g"], len(features), k, max_rounds)
    finally:
        values.unpersist()
    labelled = km.assign(rows, clusters, ["_g"], len(features), features)
    return labelled.select("id", "cluster"), clusters.drop("_g")


def segment_by(history: DataFrame, feature: str, k: int = SEGMENT_K,
               max_rounds: int = SEGMENT_ROUNDS) -> DataFrame:
    """Shoppers clustered on one attribute: ``id, cluster``."""
    rows = complete_rows(history, ["id", feature])
    return segment(rows, [feature], k, max_rounds)[0]


def segment_by_offer_date(history: DataFrame, k: int = SEGMENT_K,
                          max_rounds: int = SEGMENT_ROUNDS) -> DataFrame:
    """Shoppers clustered on how common their offer date is."""
    rows = with_date_rank(complete_rows(history, ["id", "offerdate"]))
    return segment(rows, ["date_rank"], k, max_rounds)[0]


def five_feature_rows(history: DataFrame) -> DataFrame:
    """Rows complete in all five attributes, with the date rank over them."""
    rows = complete_rows(history, ["id", "chain", "offer", "market", "repeattrips", "offerdate"])
    return with_date_rank(rows)


def segment_shoppers(history: DataFrame, k: int = SEGMENT_K,
                     max_rounds: int = SEGMENT_ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Shoppers clustered on all five attributes; returns labels and clusters."""
    rows = cut_lineage(five_feature_rows(history))
    return segment(rows, SEGMENT_FEATURES, k, max_rounds)


def segment_sizes(clusters: DataFrame) -> DataFrame:
    """``cluster, shoppers`` and the centre's coordinates, one column each."""
    return clusters.select(
        "cluster", F.col("weight").cast("bigint").alias("shoppers"),
        *[F.col("centre")[i].alias(name) for i, name in enumerate(SEGMENT_FEATURES)])
