"""Approximate price quantiles per category: each value's rank is near the target rank."""

from __future__ import annotations

import bisect
import math

import pytest

from shelfwise.plans import price_bands


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, scale):
    root = f"{data_root.rstrip('/')}/{scale}"
    prices = {}
    for r in price_bands.priced_category_lines(spark, root).collect():
        prices.setdefault(r.category, []).append(r.unit_price)
    got = {r.category: r for r in price_bands.approx_category_price_quantiles(spark, root).collect()}
    assert set(got) == set(prices)
    for category, values in prices.items():
        values.sort()
        n = len(values)
        row = got[category]
        picked = [row.p25, row.p50, row.p75, row.p95]
        assert picked == sorted(picked)
        for q, value in zip((0.25, 0.5, 0.75, 0.95), picked):
            first = bisect.bisect_left(values, value) + 1
            last = bisect.bisect_right(values, value)
            assert first <= last, (category, q)
            target = math.ceil(q * n)
            # some rank holding this price lies within 0.01 n of the target rank
            assert first - 0.01 * n <= target <= last + 0.01 * n, (category, q)
