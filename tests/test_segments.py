"""Shopper segments on the odd tables against the row-by-row clustering."""

from __future__ import annotations

import pytest

from shelfwise.operators.segments import SEGMENT_FEATURES, five_feature_rows
from shelfwise.plans import segments
from tests.brute import kmeans_rows


@pytest.mark.parametrize("job,column", [(segments.segment_by_chain, "chain"),
                                        (segments.segment_by_offer, "offer"),
                                        (segments.segment_by_market, "market"),
                                        (segments.segment_by_trips, "repeattrips")])
def test_single_feature_segments_match_row_by_row(spark, data_root, job, column):
    root = f"{data_root.rstrip('/')}/odd"
    history = spark.read.parquet(f"{root}/offer_history.parquet").collect()
    kept = [(r.id, r[column]) for r in history if r.id is not None and r[column] is not None]
    labels, *_ = kmeans_rows([(v,) for _, v in kept], 6, 10)
    got = {r.id: r.cluster for r in job(spark, root).collect()}
    assert len(got) == len(kept)
    assert {i: lab for (i, _), lab in zip(kept, labels)} == got


def test_five_feature_segment_sizes_add_up(spark, data_root):
    root = f"{data_root.rstrip('/')}/odd"
    labels = segments.shopper_segment_batch(spark, root).collect()
    sizes = segments.shopper_segment_sizes(spark, root).collect()
    assert len(sizes) <= 6
    assert sum(r.shoppers for r in sizes) == len(labels)
    counted = {}
    for r in labels:
        counted[r.cluster] = counted.get(r.cluster, 0) + 1
    assert counted == {r.cluster: r.shoppers for r in sizes}


def test_five_feature_segments_match_row_by_row(spark, data_root):
    root = f"{data_root.rstrip('/')}/odd"
    rows = five_feature_rows(spark.read.parquet(f"{root}/offer_history.parquet")).collect()
    labels, *_ = kmeans_rows([tuple(r[c] for c in SEGMENT_FEATURES) for r in rows], 6, 10)
    got = sorted((r.id, r.cluster) for r in segments.shopper_segment_batch(spark, root).collect())
    assert got == sorted((r.id, label) for r, label in zip(rows, labels))
