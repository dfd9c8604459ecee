"""Plain-Python versions of the clustering rules, row by row, for cross-checks."""

from __future__ import annotations


def sqdist(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total = total + (x - y) * (x - y)
    return total


def kmeans_rows(points, k, max_rounds):
    """Farthest-first seeding and Lloyd rounds on a list of tuples.

    Returns (labels by centre order, centres sorted, used centres of the last round).
    """
    pts = [tuple(float(v) for v in p) for p in points]
    seeds = [min(pts)]
    while len(seeds) < k:
        best = None
        for p in sorted(set(pts)):
            d = min(sqdist(p, s) for s in seeds)
            if best is None or d > best[0]:
                best = (d, p)
        if best[0] == 0:
            break
        seeds.append(best[1])
    centres = sorted(seeds)
    members = None
    for _ in range(max_rounds):
        used = sorted(centres)
        groups = {}
        for p in pts:
            c = min(used, key=lambda c: (sqdist(p, c), c))
            groups.setdefault(c, []).append(p)
        means = {}
        for c, ps in groups.items():
            dims = len(ps[0])
            means[c] = tuple(sum(p[i] for p in ps) / len(ps) for i in range(dims))
        members = (used, groups, means)
        if all(means[c] == c for c in groups):
            break
        centres = sorted(means.values())
    used, groups, means = members
    order = sorted(means.values())
    labels = []
    for p in pts:
        c = min((c for c in used if c in groups), key=lambda c: (sqdist(p, c), c))
        labels.append(order.index(means[c]))
    return labels, order, groups, means


def silhouette_rows(points, labels):
    pts = [tuple(float(v) for v in p) for p in points]
    clusters = sorted(set(labels))
    if len(clusters) < 2:
        return 0.0
    total = 0.0
    for i, p in enumerate(pts):
        own = [q for j, q in enumerate(pts) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        a = sum(sqdist(p, q) for q in own) / len(own)
        b = min(sum(sqdist(p, q) for j, q in enumerate(pts) if labels[j] == c) /
                sum(1 for lab in labels if lab == c) for c in clusters if c != labels[i])
        m = max(a, b)
        total += 0.0 if m == 0 else (b - a) / m
    return total / len(pts)
