"""The tree of common beginnings against one that lists every beginning.  All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import prefix_trie
from tests.helpers import spark_rows


def expected_tree(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
        ends[tuple(path)].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path in members:
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
    return [(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items()]


@pytest.mark.parametrize("held", [2_000_000, 20])
def test_tree_matches_a_list_of_all_beginnings(spark, monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "HELD_TURNS", held)
    draw = random.Random(4)
    paths = {7: [], 3: [("user", "hi")] * 70, 900: [("user", "hi")] * 33}
    for conv in range(10, 150):
        base = list(paths[draw.choice(list(paths))])
        cut = draw.randint(0, len(base))
        paths[conv] = base[:cut] + [(draw.choice(["user", "bot"]), draw.choice(["", "é", "yes", "no"]))
                                    for _ in range(draw.randint(0, 4))]
    turns = [(conv, i or None, role, text or None, 1) for conv, path in paths.items() for i, (role, text) in enumerate(path)]
    turns.append((None, 1, "user", "without a conversation", 1))
    draw.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, node int").repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in paths], "conv_id long")
    found = prefix_trie.prefix_tree(table, ids)
    assert spark_rows(found) == sorted(expected_tree(paths), key=repr)
    assert prefix_trie.prefix_tree(table.limit(0)).count() == 0


def test_the_number_that_most_powers_of_two_divide():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_trie.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
