"""Suffix trees of passages against a comparison of every window.  All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from shelfwise.llm import blocks, passages


def removed_words(texts: dict[int, list[str]], window: int) -> dict[int, list[str]]:
    """What is left of each text, found by looking at every window."""
    first: dict[tuple, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - window + 1):
            first.setdefault(tuple(texts[doc][i:i + window]), doc)
    left = {}
    for doc, words in texts.items():
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                keep[i:i + window] = [False] * window
        left[doc] = [w for w, k in zip(words, keep) if k]
    return left


@pytest.fixture(scope="module")
def shared_texts():
    """Texts of few and many different words with passages of each other, some one word short of a window."""
    rng = np.random.default_rng(5)
    texts: dict[int, list[str]] = {}
    for doc in range(300):
        words = [f"w{i}" for i in rng.integers(0, (3, 40, 5000)[doc % 3], rng.integers(0, 200))]
        for _ in range(doc and rng.integers(0, 3)):
            other = texts[int(rng.integers(0, doc))]
            at, length = int(rng.integers(0, len(other) + 1)), int(rng.choice([12, 13, 14, 60]))
            words[len(words) // 2:len(words) // 2] = other[at:at + length]
        texts[doc] = words
    return texts


@pytest.mark.parametrize("window", [1, 4, 13])
@pytest.mark.parametrize("partitions", [1, 25])
def test_removal_matches_every_window(spark, shared_texts, window, partitions):
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in shared_texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in passages.remove_repeats(docs.repartition(partitions), window).collect()}
    assert found == removed_words(shared_texts, window)


def test_frequent_prefixes_are_lengthened_and_every_window_has_a_group(spark):
    rng = np.random.default_rng(6)
    rows = [(d, " ".join("the" if i % 2 else f"w{rng.integers(0, 10_000)}" for i in range(400))) for d in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = passages.prefix_groups(blocks.raw_texts(docs))
    assert (groups.parts[0] == 0).any() and groups.total > 4
    hashes, sizes = blocks.word_hashes([text.encode() for _, text in rows])
    at = blocks.inside(sizes, passages.WINDOW)
    found = passages.window_groups(groups, passages.anchored(hashes, at, passages.WINDOW)[1],
                                   blocks.run_hashes(hashes, passages.WINDOW)[at])
    load = np.bincount(found, minlength=groups.total)
    assert len(load) == groups.total and load.max() < len(at) / 2


def test_anchors_found_part_by_part_are_those_of_the_whole_block():
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 3000, dtype="u8")
    at = np.flatnonzero(np.arange(3000 - 12) % 7 != 3)
    anchor, prefixes = passages.anchored(hashes, at, 13)
    parts = list(passages.anchored_parts(hashes, at, 13, most=100))
    assert max(len(a) for _, a, _ in parts) == 100
    assert np.concatenate([a for _, a, _ in parts]).tolist() == anchor.tolist()
    for length, prefix in enumerate(prefixes):
        assert np.concatenate([p[length] for _, _, p in parts]).tolist() == prefix.tolist()


def test_known_repeats_take_little_memory_beside_their_windows():
    rng = np.random.default_rng(7)
    nodes = rng.integers(0, 1 << 64, 50_000, dtype="u8")[rng.integers(0, 50_000, 400_000)]
    owners, ids = np.sort(rng.integers(0, 500, len(nodes))).astype("i4"), rng.permutation(500)
    tracemalloc.start()
    known = passages.repeats_known(nodes, owners, ids)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert known.tolist() == (ids[owners] > passages.first_owners(nodes, ids[owners])).tolist()
    assert 0 < known.sum() < len(known) and most < 2 * nodes.nbytes


def test_word_places_are_those_of_split():
    for text in (b"", b" \t", b"one", b" one\x0b\x0ctwo\r\n  three\x00\x08 \x0e\xc3\xa9 "):
        first, last = passages.word_places(text)
        assert [text[a:b] for a, b in zip(first, last)] == text.split()
