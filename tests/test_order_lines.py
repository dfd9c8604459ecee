"""Merging repeated order-line extracts into one current row per line."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from shelfwise.operators import order_lines as ol

SCHEMA = ("order_id string, order_item_seq_id string, product_id string, quantity decimal(18,6), "
          "unit_price decimal(18,3), item_description string, status_id string, order_date timestamp, "
          "created_stamp timestamp")


def _row(order, seq, status, minute, product="P1", price="5.000"):
    stamp = dt.datetime(2024, 5, 1, 12, minute)
    return (order, seq, product, Decimal("1"), Decimal(price), "item", status, stamp, stamp)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_version_wins_and_merging_is_idempotent_and_order_free(spark, scratch):
    first = spark.createDataFrame([_row("O1", "1", "CREATED", 0), _row("O1", "2", "CREATED", 0),
                                   _row("O1", "1", "CREATED", 0)], SCHEMA)
    second = spark.createDataFrame([_row("O1", "1", "SHIPPED", 5), _row("O2", "1", "CREATED", 1),
                                    # same instant, different status: the greater text wins
                                    _row("O1", "2", "APPROVED", 0)], SCHEMA)
    merged = ol.current_order_lines(first, second)
    got = {(r.order_id, r.order_item_seq_id): r.status_id for r in merged.collect()}
    assert got == {("O1", "1"): "SHIPPED", ("O1", "2"): "CREATED", ("O2", "1"): "CREATED"}
    assert _rows(ol.current_order_lines(second, first)) == _rows(merged)
    assert _rows(ol.current_order_lines(merged, first, second)) == _rows(merged)
    table = ol.upsert_current_order_lines(None, first, os.path.join(scratch, "v1"))
    table = ol.upsert_current_order_lines(table, second, os.path.join(scratch, "v2"))
    assert _rows(table) == _rows(merged)
    again = ol.upsert_current_order_lines(table, first, os.path.join(scratch, "v3"))
    assert _rows(again) == _rows(merged)
