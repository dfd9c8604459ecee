"""Laws of the band lines and the assignment preview against the cluster table."""

from __future__ import annotations

from shelfwise.plans import price_bands


def test_dominant_band_lines_match_the_report(spark, data_root):
    root = f"{data_root.rstrip('/')}/odd"
    report = {r.category: r for r in price_bands.category_price_range_batch(spark, root).collect()}
    counts = {}
    for r in price_bands.dominant_band_lines(spark, root).collect():
        band = report[r.category]
        assert band.min_price <= r.unit_price <= band.max_price
        counts[r.category] = counts.get(r.category, 0) + 1
    assert counts == {c: r.transactions for c, r in report.items()}


def test_preview_is_first_lines_by_product_with_their_cluster(spark, data_root):
    root = f"{data_root.rstrip('/')}/odd"
    clusters = {}
    for r in price_bands.category_price_clusters(spark, root).collect():
        clusters.setdefault(r.category, []).append(r)
    lines = {}
    for r in price_bands.priced_category_lines(spark, root).collect():
        lines.setdefault(r.category, []).append((r.product_id, r.unit_price))
    preview = {}
    for r in price_bands.cluster_assignment_preview(spark, root).collect():
        preview.setdefault(r.category, []).append(r)
    assert set(preview) == set(lines)
    for category, rows in preview.items():
        rows.sort(key=lambda r: r.position)
        expected = sorted(lines[category], key=lambda x: (x[0].encode(), x[1]))[:20]
        assert [r.position for r in rows] == list(range(1, len(expected) + 1))
        assert [(r.product_id, r.unit_price) for r in rows] == expected
        for r in rows:
            band = next(c for c in clusters[category] if c.cluster == r.cluster)
            assert band.min_price <= r.unit_price <= band.max_price
