"""Price-range request jobs over the request message log and the sales tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, cut_lineage
from shelfwise.sources.tables import load_table, published, stream_table
from shelfwise.streaming import range_requests as rr


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "range_requests")


def _sales(spark: SparkSession, tables: str):
    return load_table(spark, tables, "order_item"), load_table(spark, tables, "product")


def valid_range_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed price-range requests, resent ones included."""
    return rr.valid_requests(_messages(spark, tables))


def _report(spark: SparkSession, tables: str, valid: DataFrame) -> DataFrame:
    order_item, product = _sales(spark, tables)
    return cut_lineage(rr.report_for(valid, order_item, product))


def range_request_answers(spark: SparkSession, tables: str) -> DataFrame:
    """The price band answering every valid request whose category has sales."""
    valid = rr.valid_requests(_messages(spark, tables))
    return rr.answer_requests(valid, _report(spark, tables, valid))


def range_reply_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Reply messages addressed to each answered request's reply topic."""
    return rr.reply_messages(range_request_answers(spark, tables))


def rejected_range_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests that get no reply, each with the first reason that applies."""
    classified = rr.classify_requests(_messages(spark, tables))
    valid = classified.where(F.col("reason").isNull())
    return rr.rejected_requests(classified, _report(spark, tables, valid))


def price_range_request_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the request stream over the message log until it is drained and
    return the replies it sent.

    Replies, rejects and the stream checkpoint go to a new folder under the
    session's checkpoint folder.
    """
    base = f"{checkpoint_root(spark).rstrip('/')}/range-stream-{uuid.uuid4().hex}"
    messages = stream_table(spark, tables, "range_requests", rr.MESSAGE_SCHEMA).where(F.col("topic") == rr.REQUEST_TOPIC)
    query = rr.start_request_stream(messages, lambda: _sales(spark, tables), f"{base}/replies",
                                    f"{base}/rejects", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return published(spark, f"{base}/replies", "topic string, key string, value string")


# Reference SQL (DuckDB): well-formed requests are JSON objects whose three
# fields are all JSON strings.
VALID_RANGE_REQUESTS_SQL = """
SELECT "partition", "offset",
       json_extract_string(value, '$.category') AS category,
       json_extract_string(value, '$."reply-topic"') AS reply_topic,
       json_extract_string(value, '$."correlation-id"') AS correlation_id
FROM range_requests
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.category') = 'VARCHAR'
  AND json_type(value, '$."reply-topic"') = 'VARCHAR'
  AND json_type(value, '$."correlation-id"') = 'VARCHAR'
"""
