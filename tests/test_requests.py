"""Price-range requests: validation, answers, replies and the stream job."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.streaming import range_requests as rr

# made-up request messages, several deliberately malformed
VALUES = [
    '{"category": "A", "reply-topic": "r1", "correlation-id": "c1"}',
    '{"category": "A", "reply-topic": "r2", "correlation-id": "c2", "extra": "x"}',
    '{"category": 7, "reply-topic": "r", "correlation-id": "c3"}',
    '{"category": "A", "reply-topic": "r"}',
    '{"category": "A", "reply-topic": "r", "correlation-id": ',
    None,
    '["A"]',
    '{"category": "NOPE", "reply-topic": "r", "correlation-id": "c4"}',
    '{"category": null, "reply-topic": "r", "correlation-id": "c5"}',
]


def _messages(spark):
    rows = [("product_category_range", 0, i, None, None, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, rr.MESSAGE_SCHEMA)


def _sales(spark):
    order_item = spark.createDataFrame([("o", "a", Decimal(p)) for p in ["10", "10", "10", "20", "20", "99"]],
                                       "order_id string, product_id string, unit_price decimal(18,3)")
    product = spark.createDataFrame([("a", "A")], "product_id string, primary_product_category_id string")
    return order_item, product


def test_classification_and_rejects(spark):
    classified = rr.classify_requests(_messages(spark))
    reasons = {r.offset: r.reason for r in classified.collect()}
    assert reasons == {0: None, 1: None, 2: "not_a_string", 3: "missing_field", 4: "malformed", 5: "malformed",
                       6: "malformed", 7: None, 8: "not_a_string"}
    order_item, product = _sales(spark)
    report = rr.report_for(classified.where("reason IS NULL"), order_item, product)
    rejects = {r.offset: r.reason for r in rr.rejected_requests(classified, report).collect()}
    assert rejects[7] == "no_sales" and 0 not in rejects and len(rejects) == 7


def test_replies_hold_the_report_as_json_text(spark):
    order_item, product = _sales(spark)
    valid = rr.valid_requests(_messages(spark))
    answers = rr.answer_requests(valid, rr.report_for(valid, order_item, product))
    replies = {r.topic: json.loads(r.value) for r in rr.reply_messages(answers).collect()}
    assert set(replies) == {"r1", "r2"}
    inner = json.loads(replies["r1"]["spark-response"])
    assert replies["r1"]["correlation-id"] == "c1"
    assert inner == {"category": "A", "min_price": "10.0", "max_price": "10.0", "transactions": 3,
                     "total_transactions": 6, "percentage": 50.0}


def test_stream_answers_each_batch_and_resumes_from_checkpoint(spark, scratch):
    inbox = f"{scratch}/inbox"
    base = f"{scratch}/out-{uuid.uuid4().hex}"
    order_item, product = _sales(spark)
    msgs = _messages(spark)
    msgs.where("offset < 4").write.parquet(f"{inbox}/batch1")

    def run():
        stream = rr.read_message_stream(spark, f"{inbox}/*")
        q = rr.start_request_stream(stream, lambda: (order_item, product), f"{base}/replies", f"{base}/rejects",
                                    f"{base}/ckpt")
        q.awaitTermination()

    run()
    first = spark.read.parquet(f"{base}/replies").count()
    assert first == 2
    msgs.where("offset >= 4").withColumn("offset", F.col("offset")).write.parquet(f"{inbox}/batch2")
    run()
    replies = spark.read.parquet(f"{base}/replies")
    assert replies.count() == 2
    rejects = {r.offset: r.reason for r in spark.read.parquet(f"{base}/rejects").collect()}
    assert rejects == {2: "not_a_string", 3: "missing_field", 4: "malformed", 5: "malformed", 6: "malformed",
                       7: "no_sales", 8: "not_a_string"}


def test_text_after_the_object_makes_a_request_malformed(spark):
    good = '{"category": "A", "reply-topic": "r", "correlation-id": "c"}'
    # made up for the test: good, followed by text of various kinds
    values = [good, f" {good} ", f"{good} xyz", good + good, f"{good}] x", f"{good}}} x", f"{good}, 1", f"[{good}]"]
    df = spark.createDataFrame([("price", 0, i, None, None, v) for i, v in enumerate(values)], rr.MESSAGE_SCHEMA)
    reasons = {r.offset: r.reason for r in rr.classify_requests(df).collect()}
    assert [reasons[i] for i in range(len(values))] == [None, None] + ["malformed"] * 6
