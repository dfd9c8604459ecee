"""Approximate distinct shoppers per category against the exact count."""

from __future__ import annotations

import pytest

from shelfwise.plans import profiles
from tests.helpers import duckdb_rows

EXACT_VISITORS_SQL = """
SELECT h.product_category_id, count(DISTINCT v.user_login_id)
FROM server_hit h JOIN visit v ON v.visit_id = h.visit_id
WHERE v.user_login_id IS NOT NULL AND v.webapp_name = 'WEBSTORE' AND h.product_category_id IS NOT NULL
GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_visitors_within_tolerance(spark, data_root, scale):
    root = f"{data_root.rstrip('/')}/{scale}"
    exact = dict(duckdb_rows(root, EXACT_VISITORS_SQL))
    got = {r.product_category_id: r.approx_users
           for r in profiles.approx_category_visitors(spark, root).collect()}
    assert set(got) == set(exact)
    for category, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[category] - n) <= allowed, category
