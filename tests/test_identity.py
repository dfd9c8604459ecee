"""Persons behind visits: long chains of browsers and logins, against a walk through the links.  All ids are made up."""

from __future__ import annotations

import random

from shelfwise.operators import identity


def test_persons_match_a_walk_through_the_links(spark):
    rng = random.Random(4)
    rows = [(f"c{i}{k}", f"v{(i + k) * 37 % 101}", f"u{i * 53 % 101}") for i in range(60) for k in (0, 1)]  # one chain
    rows += [(f"r{i}", rng.choice([None, f"x{rng.randrange(40)}"]), rng.choice([None, f"x{rng.randrange(40)}"]))
             for i in range(60)]  # browsers and logins with the same texts
    near: dict[tuple, set] = {}
    for _, browser, login in rows:
        ends = [("browser", browser)] * (browser is not None) + [("login", login)] * (login is not None)
        for end in ends:
            near.setdefault(end, set()).update(ends)
    expected = {}
    for visit, browser, login in rows:
        seen, open_ = set(), [e for e in (("browser", browser), ("login", login)) if e[1] is not None]
        while open_:
            end = open_.pop()
            if end not in seen:
                seen.add(end)
                open_ += near[end]
        least = lambda kind: min((text for k, text in seen if k == kind), default=None)
        expected[visit] = (least("login"), least("browser"))
    visits = spark.createDataFrame(rows, "visit_id string, visitor_id string, user_login_id string")
    found = identity.visit_persons(visits).collect()
    assert len(found) == len(rows)
    assert {r.visit_id: (r.person_login, r.person_visitor) for r in found} == expected
    assert identity.visit_persons(visits.limit(0)).count() == 0
