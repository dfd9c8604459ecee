"""The neighbour graph and its search, against all inner products."""

from __future__ import annotations

import numpy as np

from shelfwise.llm import neighbours


def test_recall_scores_and_left_out_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (401, [0.0] * 16), (402, [None] * 16), (403, [float("nan")] * 16), (404, [1.0, 2.0])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                               lambda i: i % 20 == 0, most=10).collect()
    hits = 0
    for query in range(0, 400, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        score = x @ x[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(400), -score))[:10]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], score[[r.vec_id for r in own]], atol=1e-12)
    assert len(found) == 200 and hits >= 180


def test_no_usable_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([(20, None)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(empty, lambda i: i % 20 == 0).count() == 0


def test_search_follows_links_as_far_as_they_lead(spark):
    rows = spark.createDataFrame([(i, [i + 1.0, 1.0]) for i in range(8)], "vec_id long, embedding array<double>")
    chain = spark.createDataFrame([(i, i + 1, 1.0, True) for i in range(7)], "id long, other long, score float, fresh boolean")
    vectors = neighbours.usable(rows)
    found = neighbours.search(vectors, chain, vectors.where("id = 0").select("id"), most=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [7, 6, 5]


def test_vector_opposite_to_all_others_has_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 20)
    x = np.random.default_rng(4).standard_normal((300, 8)) * 0.01 + np.eye(8)[0]
    x[0] = -np.eye(8)[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(rows, lambda i: i == 0).count() == 20


def test_recall_with_cells_much_smaller_than_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 40)
    rng = np.random.default_rng(6)
    x = rng.standard_normal((12, 12))[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 12)) * 0.6
    x[:200] = x[0]  # equal vectors, more than a cell holds
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 2, "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, lambda i: i % 20 == 0).collect()
    hits = 0
    for query in range(0, 1500, 20):
        score = x @ x[query]
        score[query] = -np.inf
        own = [r for r in found if r.query_id == query]
        assert len({r.vec_id for r in own}) == 20
        hits += sum(r.score >= np.sort(score)[-20] - 1e-9 for r in own)
    assert hits >= 0.9 * 20 * 75
