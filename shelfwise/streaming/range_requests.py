"""Price-range requests from a message stream, answered with the price-band report.

Messages have the usual broker frame (``topic, partition, offset,
msg_timestamp, key, value``).  A request is valid when ``value`` is a JSON
object whose ``category``, ``reply-topic`` and ``correlation-id`` are all JSON
strings; extra fields are ignored and the category is used verbatim.  JSON
types are read from a variant, so the number 7 is not mistaken for "7".

A valid request is answered when the price-band report, computed on the
sales tables as they are when its micro-batch runs, has a row for its
category.  The reply goes to the request's reply topic with key
``spark-response``; its value holds the correlation id and the report row as
JSON text.  Requests that get no reply are quarantined with a reason.

The stream job uses ``foreachBatch``: each micro-batch computes the report
only for the distinct categories it asks about, joins it back to the
requests, and writes replies and rejects.  The checkpoint is committed after
the sinks, so a restart replays an unfinished batch: replies are at least
once and consumers deduplicate on the correlation id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import pricing
from shelfwise.session import join_small

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, msg_timestamp timestamp, "
                  "key string, value string")
REQUEST_TOPIC = "product_category_range"
REPLY_KEY = "spark-response"
FIELDS = ("category", "reply-topic", "correlation-id")


def classify_requests(messages: DataFrame) -> DataFrame:
    """Adds ``category, reply_topic, correlation_id`` and ``reason`` (null when valid).

    Reasons, first that applies: ``malformed`` (null value, or not a JSON
    object and nothing else), ``missing_field``, ``not_a_string``.
    """
    # The parser stops at the end of the first value.  Text after it shows when
    # the value stands inside an object, or makes up more than one array entry.
    whole = (F.expr("""try_parse_json(concat('{"v":', value, '}'))""").isNotNull()
             & (F.size(F.expr("try_variant_get(try_parse_json(concat('[', value, ']')), '$', 'array<variant>')")) == 1))
    v = F.when(F.coalesce(whole, F.lit(False)), F.expr("try_parse_json(value)"))
    df = messages.withColumn("_v", v)
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    kinds = [F.expr(f"schema_of_variant(variant_get(_v, '$[\"{name}\"]'))") for name in FIELDS]
    missing = F.lit(False)
    not_string = F.lit(False)
    for kind in kinds:
        missing = missing | kind.isNull()
        not_string = not_string | (kind != F.lit("STRING"))
    reason = (F.when(F.col("value").isNull() | F.col("_v").isNull() | ~is_object, F.lit("malformed"))
              .when(missing, F.lit("missing_field"))
              .when(not_string, F.lit("not_a_string")))
    fields = [F.expr(f"try_variant_get(_v, '$[\"{name}\"]', 'string')") for name in FIELDS]
    return df.select(
        "*", reason.alias("reason"),
        F.when(reason.isNull(), fields[0]).alias("category"),
        F.when(reason.isNull(), fields[1]).alias("reply_topic"),
        F.when(reason.isNull(), fields[2]).alias("correlation_id"),
    ).drop("_v")


def valid_requests(messages: DataFrame) -> DataFrame:
    """``partition, offset, category, reply_topic, correlation_id`` of valid requests."""
    return classify_requests(messages).where(F.col("reason").isNull()).select(
        "partition", "offset", "category", "reply_topic", "correlation_id")


def answer_requests(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Valid requests joined to the report on category; unmatched ones drop out.

    The report has one row per category, and is broadcast after a size check.
    """
    return join_small(requests, report, "category").select(
        "partition", "offset", "correlation_id", "reply_topic", "category",
        "min_price", "max_price", "transactions", "total_transactions", "percentage")


def rejected_requests(classified: DataFrame, report: DataFrame) -> DataFrame:
    """``partition, offset, reason`` of every message that gets no reply."""
    bad = classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    valid = classified.where(F.col("reason").isNull())
    cats = report.select("category")
    no_sales = join_small(valid, cats, "category", "left_anti").select(
        "partition", "offset", F.lit("no_sales").alias("reason"))
    return bad.unionByName(no_sales)


def reply_messages(answers: DataFrame, percentage_field: str = "percentage") -> DataFrame:
    """``topic, key, value`` replies addressed to each request's reply topic."""
    inner = F.to_json(pricing.report_struct(answers, percentage_field))
    value = F.to_json(F.struct(F.col("correlation_id").alias("correlation-id"),
                               inner.alias("spark-response")))
    return answers.select(F.col("reply_topic").alias("topic"), F.lit(REPLY_KEY).alias("key"),
                          value.alias("value"))


def report_for(requests: DataFrame, order_item: DataFrame, product: DataFrame) -> DataFrame:
    """The price-band report restricted to the categories that were asked for."""
    asked = requests.select("category").distinct()
    return pricing.category_price_ranges(order_item, product, categories=asked)


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None, topic: str = REQUEST_TOPIC) -> DataFrame:
    """Messages of one topic as a stream.

    ``fmt`` is a file format (messages landed as files, ``path`` a folder or
    glob) or ``kafka`` (``options`` carry the servers; ``path`` is ignored).
    """
    if fmt == "kafka":
        opts = {"subscribe": topic, **(options or {})}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("msg_timestamp"),
                          F.col("key").cast("string"), F.col("value").cast("string"))
    stream = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**(options or {})).load(path)
    return stream.where(F.col("topic") == topic)


def write_messages(df: DataFrame, sink: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Appends ``topic, key, value`` rows to a broker (``kafka``) or a file folder."""
    if fmt == "kafka":
        df.write.format("kafka").options(**(options or {})).save()
    else:
        df.write.mode("append").format(fmt).options(**(options or {})).save(sink)


def start_request_stream(messages: DataFrame, load_sales: Callable[[], tuple[DataFrame, DataFrame]],
                         replies_sink: str, rejects_sink: str, checkpoint: str,
                         sink_format: str = "parquet", sink_options: dict[str, str] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Answer each micro-batch of requests and write replies and rejects.

    ``load_sales`` returns ``(order_item, product)`` as they are at batch
    time, so answers follow changing sales data.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_requests(batch).persist()
        try:
            valid = classified.where(F.col("reason").isNull())
            order_item, product = load_sales()
            report = report_for(valid, order_item, product).persist()
            answers = answer_requests(valid.select("partition", "offset", "category", "reply_topic",
                                                   "correlation_id"), report)
            write_messages(reply_messages(answers), replies_sink, sink_format, sink_options)
            rejects = rejected_requests(classified, report).withColumn("epoch", F.lit(epoch_id))
            rejects.write.mode("append").parquet(rejects_sink)
            report.unpersist()
        finally:
            classified.unpersist()

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
