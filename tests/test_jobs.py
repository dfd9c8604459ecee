"""Scheduled jobs write their sinks: one-file CSV and JSON exports, the report
document, messages, the saved model and the appended k history."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.ml.fpm import FPGrowthModel

from shelfwise.operators import baskets
from shelfwise.plans import jobs, price_bands
from shelfwise.sources import history


def _one_part(folder: str, suffix: str) -> str:
    parts = [p for p in glob.glob(f"{folder}/part-*") if p.endswith(suffix)]
    assert len(parts) == 1, parts
    return parts[0]


def test_price_range_job_writes_every_sink(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.price_range_job(spark, tables, scratch)
    expected = {r.category: r for r in price_bands.category_price_range_batch(spark, tables).collect()}
    with open(_one_part(f"{scratch}/report_csv", ".csv")) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "category,min_price,max_price,transactions,total_transactions,percentage"
    assert len(lines) == len(expected) + 1
    with open(_one_part(f"{scratch}/report_json", ".json")) as fh:
        rows = [json.loads(line) for line in fh]
    for row in rows:
        want = expected[row["category"]]
        assert row["min_price"] == str(float(want.min_price)) and row["max_price"] == str(float(want.max_price))
        assert row["transactions"] == want.transactions and row["percentage"] == want.percentage
    with open(_one_part(f"{scratch}/report_document", ".txt")) as fh:
        document = json.loads(fh.read())
    assert [d["category"] for d in document] == sorted(expected)
    messages = spark.read.parquet(f"{scratch}/messages").collect()
    assert sorted((m.topic, m.key) for m in messages) == sorted((f"{c}_kmeans", c) for c in expected)
    assert all(json.loads(m.value)["category"] == m.key for m in messages)


def test_also_bought_job_writes_predictions_export_and_model(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    as_of = dt.datetime(2024, 3, 7, 15, 30)
    jobs.also_bought_job(spark, tables, scratch, as_of=as_of)
    with open(_one_part(f"{scratch}/predictions", ".json")) as fh:
        predictions = [json.loads(line) for line in fh]
    pairs = {(p["items"][0], b) for p in predictions for b in p["prediction"]}
    written = spark.read.csv(f"{scratch}/product_assoc", header=True)
    assert written.columns == ["product-id", "product-id-to", "product-assoc-type-id", "start-date"]
    exported = written.collect()
    assert all(row[2:] == ("ALSO_BOUGHT", "03/07/2024") for row in exported)
    assert len(exported) == len(pairs)
    model = FPGrowthModel.load(f"{scratch}/model")
    assert model.freqItemsets.count() > 0


def test_optimal_k_history_appends_and_latest_run_wins(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    path = os.path.join(scratch, "k_history")
    jobs.optimal_k_job(spark, tables, path, "run-1")
    jobs.optimal_k_job(spark, tables, path, "run-2")
    stored = spark.read.parquet(path)
    per_run = {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert per_run["run-1"] == per_run["run-2"] > 0
    latest = history.latest_optimal_k(stored).collect()
    assert {r.run_id for r in latest} == {"run-2"}


def test_recommendation_jobs_write_lists_holdout_and_model(spark, data_root, scratch):
    from pyspark.ml.recommendation import ALSModel

    tables = f"{data_root}/sf0.001"
    jobs.rating_job(spark, tables, f"{scratch}/ratings")
    jobs.purchase_job(spark, tables, f"{scratch}/purchases")
    for name in ("holdout", "top_items", "top_users", "sample_users", "sample_items", "rejected"):
        spark.read.parquet(f"{scratch}/ratings/{name}")
    assert spark.read.parquet(f"{scratch}/ratings/sample_users").select("user_id").distinct().count() <= 3
    top = spark.read.parquet(f"{scratch}/purchases/top_products")
    assert top.columns == ["user", "rank", "product", "score"] and top.count() > 0
    assert ALSModel.load(f"{scratch}/purchases/model").rank == 10


def test_association_table_keeps_ended_pairs_and_ignores_repeated_runs(spark):
    columns = jobs.ASSOC_COLUMNS
    schema = ", ".join(f"{c} {'timestamp' if c.endswith(('_DATE', '_STAMP')) else 'string'}" for c in columns)
    pairs = lambda *rows: spark.createDataFrame(rows, "product_id string, recommended_product_id string")
    state = lambda table: sorted((r.PRODUCT_ID, r.PRODUCT_ID_TO, r.FROM_DATE.year, r.THRU_DATE and r.THRU_DATE.year)
                                 for r in table.collect())
    first = baskets.sync_product_assoc(spark.createDataFrame([], schema), pairs(("a", "b"), ("b", "a")), "2021-05-01")
    second = baskets.sync_product_assoc(first, pairs(("a", "b"), ("c", "a")), "2022-05-01")
    assert state(second) == [("a", "b", 2021, None), ("b", "a", 2021, 2022), ("c", "a", 2022, None)]
    again = baskets.sync_product_assoc(second, pairs(("a", "b"), ("c", "a")), "2023-05-01")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, second.collect()))
    back = baskets.sync_product_assoc(second, pairs(("b", "a")), "2024-05-01")
    assert ("b", "a", 2024, None) in state(back) and ("b", "a", 2021, 2022) in state(back)


def test_jobs_read_text_and_csv_files(spark, scratch):
    lines = [f"{u}::{i}::{(u * i) % 5 + 1}::7" for u in range(12) for i in range(9)]  # made-up ratings
    with open(f"{scratch}/ratings.dat", "w") as file:
        file.write("\n".join([*lines, "broken"]))
    jobs.rating_selection_job(spark, f"{scratch}/ratings.dat", f"{scratch}/selection")
    errors = spark.read.parquet(f"{scratch}/selection/errors").collect()
    assert len(errors) == 9 and sum(r.chosen for r in errors) == 1
    # the last digits depend on the order in which tasks finish
    assert len({(r.scored_rows, round(r.baseline_rmse, 9)) for r in errors}) == 1 and errors[0].scored_rows == len(lines)
    assert min(errors, key=lambda r: r.rmse).chosen
    spark.createDataFrame([("1", "x"), ("1", "y"), ("2", "z"), ("2", "y")], "order_id string, product_id string").write.csv(
        f"{scratch}/order_item.csv", header=True)
    spark.createDataFrame([("x", "Cup"), ("z", "Cup"), ("y", "Pan")], "product_id string, product_name string").write.csv(
        f"{scratch}/product.csv", header=True)
    jobs.named_basket_job(spark, scratch, f"{scratch}/named")
    itemsets = {tuple(r["items"]): r.freq for r in spark.read.parquet(f"{scratch}/named/itemsets").collect()}
    assert itemsets == {("Cup",): 2, ("Pan",): 2, ("Cup", "Pan"): 2}


def test_value_history_feeds_the_value_model(spark, data_root, scratch):
    jobs.clv_history_job(spark, f"{data_root}/sf0.001", f"{scratch}/history")
    history = spark.read.csv(f"{scratch}/history", header=True)
    assert history.columns == ["CUST_ID", *[f"MONTH_{i}" for i in range(1, 7)], "CLV"]
    jobs.clv_job(spark, f"{scratch}/history", f"{scratch}/model")
    assert spark.read.parquet(f"{scratch}/model/scores").count() == history.count() > 0
