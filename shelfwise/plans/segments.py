"""Shopper-segmentation jobs over the offer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import repeat_shoppers
from shelfwise.operators import segments as sg
from shelfwise.sources.tables import load_table


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "offer_history")


def segment_by_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six shopper groups by store chain."""
    return sg.segment_by(_history(spark, tables), "chain")


def segment_by_offer(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six shopper groups by offer id."""
    return sg.segment_by(_history(spark, tables), "offer")


def segment_by_market(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six shopper groups by market."""
    return sg.segment_by(_history(spark, tables), "market")


def segment_by_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six shopper groups by number of repeat trips."""
    return sg.segment_by(_history(spark, tables), "repeattrips")


def segment_by_offer_date(spark: SparkSession, tables: str) -> DataFrame:
    """Up to six shopper groups by how common their offer date is."""
    return sg.segment_by_offer_date(_history(spark, tables))


def offer_date_index(spark: SparkSession, tables: str) -> DataFrame:
    """Offer dates ranked by how many shoppers got an offer on each."""
    return sg.offer_date_index(_history(spark, tables))


def shopper_segment_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Six shopper groups by chain, offer, market, repeat trips and offer date."""
    return sg.segment_shoppers(_history(spark, tables))[0]


def shopper_segment_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Size and centre of each five-feature shopper segment."""
    return sg.segment_sizes(sg.segment_shoppers(_history(spark, tables))[1])


def repeat_shopper_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each shopper who got an offer is to buy again."""
    return repeat_shoppers.predict_return(_history(spark, tables))


def repeat_shopper_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The error of those predictions beside two simple ones: the overall mean and each offer's."""
    history = _history(spark, tables)
    return repeat_shoppers.prediction_errors(history, repeat_shoppers.predict_return(history))


# Reference SQL (DuckDB) for the date index.
OFFER_DATE_INDEX_SQL = """
SELECT label, shoppers, CAST(row_number() OVER (ORDER BY shoppers DESC, label) - 1 AS INTEGER) AS date_rank
FROM (SELECT strftime(offerdate, '%Y-%m-%d') AS label, CAST(count(*) AS BIGINT) AS shoppers
      FROM offer_history WHERE offerdate IS NOT NULL GROUP BY 1)
"""
