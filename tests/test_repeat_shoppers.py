"""Predictions of who comes back: no worse than simple ones, and blind to the shopper's own outcome."""

from __future__ import annotations

import random

import pytest

from shelfwise.operators.repeat_shoppers import predict_return, prediction_errors

SCHEMA = "id bigint, chain int, offer int, market int, repeattrips int, repeater string, offerdate date"


def made_up_offers(by_offer: bool) -> list[tuple]:
    draw = random.Random(7)
    rows = []
    for shopper in range(1500):
        offer = draw.choice([None, 1, 2, 3, 4])
        likely = {1: 0.9, 2: 0.1}.get(offer, 0.5) if by_offer else 0.3
        rows.append((shopper, draw.randint(1, 40), offer, draw.choice([None, 5, 6]), None, "t" if draw.random() < likely else "f", None))
    return rows


@pytest.mark.parametrize("by_offer", [True, False])
def test_error_is_near_the_better_simple_prediction(spark, by_offer):
    offers = spark.createDataFrame(made_up_offers(by_offer), SCHEMA)
    errors = prediction_errors(offers, predict_return(offers)).first()
    assert errors["shoppers"] == 1500
    assert errors["model"] <= 1.05 * min(errors["overall_mean"], errors["offer_mean"]) + 0.001
    assert not by_offer or errors["model"] < 0.9 * errors["overall_mean"]


def test_own_outcome_changes_nothing_and_unknown_outcomes_are_predicted(spark):
    rows = made_up_offers(True)[:60]
    seen = {}
    for outcome in ("t", "f", None, "T"):
        changed = [(*rows[0][:5], outcome, None), *rows[1:]]
        scored = {r["id"]: r["probability"] for r in predict_return(spark.createDataFrame(changed, SCHEMA)).collect()}
        assert len(scored) == 60 and all(0 <= p <= 1 for p in scored.values())
        seen[outcome] = round(scored[0], 9)
    assert len(set(seen.values())) == 1


def test_without_known_outcomes_all_is_even(spark):
    unknown = spark.createDataFrame([(1, 2, 3, 4, 0, None, None)], SCHEMA)
    assert predict_return(unknown).first()["probability"] == pytest.approx(0.5)
    assert predict_return(unknown.limit(0)).count() == 0
