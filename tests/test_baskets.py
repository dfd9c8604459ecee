"""Baskets, frequent itemsets, rules and also-bought lists."""

from __future__ import annotations

import itertools
import math

import pytest

from shelfwise.operators import baskets as bk
from shelfwise.plans import baskets as jobs


def _baskets(spark, rows):
    return spark.createDataFrame(rows, "order_id string, items array<string>")


def _brute_itemsets(baskets, min_count):
    counts = {}
    for items in baskets:
        items = sorted(set(items))
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


SMALL = [("1", ["A", "B", "C"]), ("2", ["A", "B"]), ("3", ["A", "C"]), ("4", ["D"]), ("5", [])]


def test_small_itemsets_and_rules(spark):
    m = jobs.mine(_baskets(spark, SMALL), 0.4)
    got = {tuple(r.items): r.freq for r in m.itemsets.collect()}
    assert got == {("A",): 3, ("B",): 2, ("C",): 2, ("A", "B"): 2, ("A", "C"): 2}
    rules = {(tuple(r.antecedent), r.consequent): r.confidence
             for r in bk.association_rules(m.itemsets, m.n_baskets).collect()}
    assert rules == {(("A",), "B"): pytest.approx(2 / 3), (("A",), "C"): pytest.approx(2 / 3),
                     (("B",), "A"): 1.0, (("C",), "A"): 1.0}


def test_small_also_bought(spark):
    m = jobs.mine(_baskets(spark, SMALL), 0.4)
    catalogue = spark.createDataFrame([(x,) for x in "ABCDE"], "product_id string")
    got = {r.items[0]: list(r.prediction) for r in bk.also_bought(m.itemsets, catalogue).collect()}
    assert got == {"A": ["B", "C"], "B": ["A"], "C": ["A"], "D": [], "E": []}


def test_itemsets_and_rules_match_brute_force(spark, data_root):
    root = f"{data_root}/sf0.001"
    baskets = jobs.order_baskets(spark, root)
    rows = [list(r.items) for r in baskets.collect()]
    n = len(rows)
    min_count = math.ceil(0.001 * n)
    expected = _brute_itemsets(rows, min_count)
    m = jobs.mine(baskets)
    got = {tuple(r.items): r.freq for r in m.itemsets.collect()}
    assert got == expected
    rules = bk.association_rules(m.itemsets, n).collect()
    for r in rules:
        both = tuple(sorted([*r.antecedent, r.consequent]))
        assert r.confidence == pytest.approx(expected[both] / expected[tuple(r.antecedent)])
        assert r.support == pytest.approx(expected[both] / n)
        assert r.lift == pytest.approx(r.confidence / (expected[(r.consequent,)] / n))
    assert len(rules) == sum(len(k) for k in expected if len(k) >= 2)


def test_complete_baskets_matches_rule_scan(spark, data_root):
    root = f"{data_root}/sf0.001"
    m = jobs.mine(jobs.order_baskets(spark, root))
    rules = [(set(r.antecedent), r.consequent) for r in bk.association_rules(m.itemsets, m.n_baskets).collect()]
    got = {r.order_id: list(r.prediction) for r in bk.complete_baskets(
        m.baskets, bk.association_rules(m.itemsets, m.n_baskets)).collect()}
    for r in m.baskets.collect():
        items = set(r.items)
        expected = sorted({c for a, c in rules if a <= items} - items)
        assert got[r.order_id] == expected


def test_recommendations_are_symmetric(spark, data_root):
    pairs = {(r.product_id, r.recommended_product_id)
             for r in jobs.recommendation_pairs(spark, f"{data_root}/sf0.01").collect()}
    assert pairs
    assert all((b, a) in pairs for a, b in pairs)


def test_top_lists_order(spark):
    itemsets = spark.createDataFrame(
        [(["b"], 5), (["a"], 5), (["a", "b"], 5), (["c"], 9), (["a", "c"], 1)], "items array<string>, freq bigint")
    got = [(r.rank, list(r.items)) for r in bk.top_itemsets(itemsets, 3).collect()]
    assert got == [(1, ["c"]), (2, ["a"]), (3, ["a", "b"])]
