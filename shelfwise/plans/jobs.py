"""Scheduled batch jobs: compute a result and write it to its sinks.

Run one with ``python -m shelfwise.plans.jobs <job> --tables <folder> --out <folder>``.
Each job replaces its earlier output, so a rerun on a schedule leaves one
current copy.  Message and database sinks are used only when configured.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import price_text
from shelfwise.operators import baskets as bk
from shelfwise.operators import lifetime_value as lv
from shelfwise.operators import pricing
from shelfwise.operators import profiles as pr
from shelfwise.operators import recommend as rc
from shelfwise.operators import repeat_shoppers
from shelfwise.operators import segments as sg
from shelfwise.plans import baskets, lifetime_value, price_bands, recommend
from shelfwise.session import build_session, cut_lineage
from shelfwise.sources import files, history, jdbc, models
from shelfwise.sources.tables import load_table, published
from shelfwise.streaming import trending, visit_sessions
from shelfwise.streaming.range_requests import write_messages

ASSOC_COLUMNS = ("PRODUCT_ID", "PRODUCT_ID_TO", "PRODUCT_ASSOC_TYPE_ID", "FROM_DATE", "THRU_DATE", "LAST_UPDATED_STAMP",
                 "LAST_UPDATED_TX_STAMP", "CREATED_STAMP", "CREATED_TX_STAMP", "REASON")


def also_bought_job(spark: SparkSession, tables: str, out: str, as_of: dt.datetime | None = None,
                    overwrite_model: bool = False, db_url: str | None = None,
                    db_properties: dict[str, str] | None = None) -> None:
    """Mine baskets, save the model, write predictions (JSON) and the
    ALSO_BOUGHT association file (CSV); append to the database when given."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    orders = bk.build_baskets(load_table(spark, tables, "order_item").select("order_id", "product_id")).persist()
    model = bk.fit_fpgrowth(orders)
    orders.unpersist()
    models.save_model(model, f"{out}/model", overwrite=overwrite_model)
    itemsets = cut_lineage(bk.frequent_itemsets(model))
    predictions = cut_lineage(bk.also_bought(itemsets, load_table(spark, tables, "product")))
    files.write_single_json(predictions, f"{out}/predictions")
    pairs = bk.recommendation_pairs(predictions)
    bk.product_assoc_export(pairs, F.lit(as_of)).write.mode("overwrite").option("header", "true").csv(f"{out}/product_assoc")
    if db_url:
        jdbc.append_table(bk.product_assoc_rows(pairs, F.lit(as_of)), db_url, "PRODUCT_ASSOC", db_properties)


def product_assoc_job(spark: SparkSession, tables: str, out: str, as_of: str, previous: str | None = None) -> None:
    """Bring the association table up to date and write it to ``out``, a new folder.

    ``previous`` is the table that the last run wrote; without it all pairs are new.
    """
    schema = ", ".join(f"{c} {'timestamp' if c.endswith(('_DATE', '_STAMP')) else 'string'}" for c in ASSOC_COLUMNS)
    table = spark.read.schema(schema).parquet(previous) if previous else spark.createDataFrame([], schema)
    bk.sync_product_assoc(table, baskets.pairs_as_of(spark, tables, as_of), as_of).write.parquet(out)


def named_basket_job(spark: SparkSession, csv_folder: str, out: str) -> None:
    """Mine baskets of product names from ``order_item.csv`` and ``product.csv``; write itemsets and the model."""
    lines = baskets.named_basket_lines(*(files.read_csv(spark, f"{csv_folder}/{name}.csv") for name in ("order_item", "product")))
    model = bk.fit_fpgrowth(bk.build_baskets(lines, "order_id", "item"))
    models.save_model(model, f"{out}/model", overwrite=True)
    bk.frequent_itemsets(model).write.mode("overwrite").parquet(f"{out}/itemsets")


def trending_job(spark: SparkSession, hits_folder: str, out: str) -> None:
    """Follow the hit files that land in a folder and keep the daily ranking in ``out`` up to date until stopped."""
    hits = spark.readStream.schema(trending.HIT_SCHEMA).parquet(hits_folder)
    trending.start_trending_stream(hits, f"{out}/counts", f"{out}/ranking", f"{out}/checkpoint",
                                   {"processingTime": "1 minute"}).awaitTermination()


def visit_session_job(spark: SparkSession, hits_folder: str, out: str) -> None:
    """Read the hit files that landed in a folder since the last run and write the sessions of all visits anew."""
    hits = spark.readStream.schema(trending.HIT_SCHEMA).parquet(hits_folder)
    visit_sessions.start_session_stream(hits, f"{out}/half_hours", f"{out}/checkpoint").awaitTermination()
    log = published(spark, f"{out}/half_hours", visit_sessions.LOG_SCHEMA)
    visit_sessions.join_half_hours(visit_sessions.current_half_hours(log)).write.mode("overwrite").parquet(f"{out}/sessions")


def repeat_shopper_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write how likely each shopper is to come back, and the error beside those of two simple predictions."""
    offers = load_table(spark, tables, "offer_history")
    predictions = cut_lineage(repeat_shoppers.predict_return(offers))
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    repeat_shoppers.prediction_errors(offers, predictions).write.mode("overwrite").parquet(f"{out}/errors")


def clv_history_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write the value model's training history as CSV, for ``clv_job`` to read."""
    history = lifetime_value.clv_history_build(spark, tables)
    history.toDF(*[c.upper() for c in history.columns]).write.mode("overwrite").option("header", "true").csv(out)


def rating_selection_job(spark: SparkSession, tables: str, out: str) -> None:
    """Choose the rating model's setting, fit it to all ratings and save it beside the errors of all settings."""
    errors = recommend.rating_model_selection(spark, tables)
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    best = errors.where("chosen").first()
    ratings = cut_lineage(recommend.parse_rating_lines(spark, tables))
    model = rc.fit_als(ratings, "user_id", "item_id", "rating", best["rank"], reg=best["regularisation"],
                       centre=rc.mean_rating(ratings, "rating"))
    models.save_model(model, f"{out}/model", overwrite=True)


def price_range_job(spark: SparkSession, tables: str, out: str, broker: dict[str, str] | None = None) -> None:
    """Write the price-band report as CSV (prices as text) and JSON lines, the
    whole-report document, and one message per category."""
    report = cut_lineage(price_bands.category_price_range_batch(spark, tables))
    text_prices = report.select(
        "category", price_text(F.col("min_price")).alias("min_price"),
        price_text(F.col("max_price")).alias("max_price"),
        "transactions", "total_transactions", "percentage")
    files.write_single_csv(text_prices, f"{out}/report_csv")
    files.write_single_json(text_prices, f"{out}/report_json")
    files.write_text_document(pricing.report_document(report), f"{out}/report_document", "report")
    messages = pricing.report_messages(report)
    if broker:
        write_messages(messages, "", "kafka", broker)
    else:
        write_messages(messages, f"{out}/messages", "parquet")


def optimal_k_job(spark: SparkSession, tables: str, history_path: str, run_id: str) -> None:
    """Choose each category's band count and append it to the k history."""
    history.append_optimal_k(price_bands.category_optimal_k(spark, tables), history_path, run_id)


def visitor_profile_job(spark: SparkSession, tables: str, out: str) -> None:
    """Write the platform, category and product profiles as tables."""
    visits = pr.store_visits(load_table(spark, tables, "visit"))
    hits = load_table(spark, tables, "server_hit")
    pr.visit_platform_counts(visits, load_table(spark, tables, "user_agent"),
                             load_table(spark, tables, "platform_type")).write.mode("overwrite").parquet(
        f"{out}/platform")
    pr.visit_category_counts(visits, hits).write.mode("overwrite").parquet(f"{out}/category")
    pr.visit_product_counts(visits, hits).write.mode("overwrite").parquet(f"{out}/product")


def clv_job(spark: SparkSession, history_csv: str, out: str) -> None:
    """Fit the value model on a CSV history; write scores, coefficients, metrics and
    the objective value of every iteration."""
    rows = lv.training_rows(files.read_csv(spark, history_csv, infer=True)).persist()
    model = lv.fit(rows)
    lv.score(model, rows).write.mode("overwrite").parquet(f"{out}/scores")
    spark.createDataFrame(lv.coefficients(model), "term string, value double").write.mode("overwrite").parquet(
        f"{out}/coefficients")
    lv.metrics(lv.score(model, rows)).write.mode("overwrite").parquet(f"{out}/metrics")
    lifetime_value.training_history(spark, model).write.mode("overwrite").parquet(f"{out}/history")
    rows.unpersist()


def rating_job(spark: SparkSession, tables: str, out: str) -> None:
    """Quarantine bad lines, fit, report held-out error, recommend, save the model."""
    recommend.rejected_rating_lines(spark, tables).write.mode("overwrite").parquet(f"{out}/rejected")
    fitted = recommend.fit_ratings(spark, tables)
    rc.holdout_rmse(fitted.model, fitted.train, fitted.test, "rating", fitted.centre).write.mode("overwrite").parquet(
        f"{out}/holdout")
    rc.top_items_per_user(fitted.model).write.mode("overwrite").parquet(f"{out}/top_items")
    rc.top_users_per_item(fitted.model).write.mode("overwrite").parquet(f"{out}/top_users")
    rc.top_items_for_users(fitted.model, rc.smallest_ids(fitted.data, "user_id")).write.mode(
        "overwrite").parquet(f"{out}/sample_users")
    rc.top_users_for_items(fitted.model, rc.smallest_ids(fitted.data, "item_id")).write.mode(
        "overwrite").parquet(f"{out}/sample_items")
    models.save_model(fitted.model, f"{out}/model", overwrite=True)


def purchase_job(spark: SparkSession, tables: str, out: str) -> None:
    """Quarantine bad purchase-count lines, fit on counts, report held-out
    error, recommend products per shopper (by name) and shoppers per product,
    save the model."""
    recommend.rejected_purchase_count_lines(spark, tables).write.mode("overwrite").parquet(f"{out}/rejected")
    fitted = recommend.fit_purchases(spark, tables)
    names = fitted.index.select("user_index", "user")
    rc.holdout_rmse(fitted.model, fitted.train, fitted.test, "count").write.mode("overwrite").parquet(
        f"{out}/holdout")
    rc.top_items_per_user(fitted.model).join(names, "user_index").select(
        "user", "rank", "product", "score").write.mode("overwrite").parquet(f"{out}/top_products")
    rc.top_users_per_item(fitted.model).join(names, "user_index").select(
        "product", "rank", "user", "score").write.mode("overwrite").parquet(f"{out}/top_shoppers")
    models.save_model(fitted.model, f"{out}/model", overwrite=True)


def shopper_segment_job(spark: SparkSession, offers_csv_gz: str, out: str) -> None:
    """Segment shoppers from the gzip CSV offer history."""
    schema = "id long, chain int, offer int, market int, repeattrips int, repeater string, offerdate date"
    hist = files.read_csv_gzip(spark, offers_csv_gz, schema, spark.sparkContext.defaultParallelism)
    labels, clusters = sg.segment_shoppers(hist)
    labels.write.mode("overwrite").parquet(f"{out}/labels")
    sg.segment_sizes(clusters).write.mode("overwrite").parquet(f"{out}/sizes")


JOBS = {
    "also_bought": lambda s, a: also_bought_job(s, a.tables, a.out, overwrite_model=a.overwrite, db_url=a.db_url),
    "product_assoc": lambda s, a: product_assoc_job(s, a.tables, a.out, a.as_of, a.previous),
    "named_baskets": lambda s, a: named_basket_job(s, a.tables, a.out),
    "trending": lambda s, a: trending_job(s, a.tables, a.out),
    "visit_sessions": lambda s, a: visit_session_job(s, a.tables, a.out),
    "repeat_shoppers": lambda s, a: repeat_shopper_job(s, a.tables, a.out),
    "clv_history": lambda s, a: clv_history_job(s, a.tables, a.out),
    "rating_selection": lambda s, a: rating_selection_job(s, a.tables, a.out),
    "price_range": lambda s, a: price_range_job(
        s, a.tables, a.out, {"kafka.bootstrap.servers": a.broker} if a.broker else None),
    "optimal_k": lambda s, a: optimal_k_job(s, a.tables, a.out, a.run_id),
    "visitor_profile": lambda s, a: visitor_profile_job(s, a.tables, a.out),
    "ratings": lambda s, a: rating_job(s, a.tables, a.out),
    "clv": lambda s, a: clv_job(s, a.tables, a.out),
    "shopper_segments": lambda s, a: shopper_segment_job(s, a.tables, a.out),
    "purchases": lambda s, a: purchase_job(s, a.tables, a.out),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the store's Parquet tables, or the JDBC "
                        "address of a database; for clv and shopper_segments the CSV file of their history, for "
                        "named_baskets a folder of CSV files, for trending and visit_sessions the folder where hit files land; ratings, "
                        "rating_selection and purchases also take text files")
    parser.add_argument("--out", required=True, help="output folder (or k history folder)")
    parser.add_argument("--run-id", default=dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S"))
    parser.add_argument("--as-of", default=dt.datetime.now(dt.timezone.utc).isoformat(), help="time of a product_assoc run")
    parser.add_argument("--previous", help="association table that the last product_assoc run wrote")
    parser.add_argument("--db-url", help="JDBC address of the database that also_bought appends its associations to")
    parser.add_argument("--broker", help="message servers that price_range sends its report to")
    parser.add_argument("--overwrite", action="store_true", help="replace a saved model")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"shelfwise-{args.job}")
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
