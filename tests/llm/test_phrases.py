"""Collocations and benchmark passages on small rows, against versions that list every phrase.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import collocations, decontamination

SENTENCE = "Red apples grow on old trees, and old trees grow red apples; red apples fall"
TEXTS = [
    (0, f"{SENTENCE}.\n{SENTENCE}", "en"), (1, SENTENCE, "en"), (2, SENTENCE, None), (3, None, "en"), (4, "", None),
    (5, "old trees " * 300, "en"), (6, "ä ö\tä ö ä  ö!ä ö\r\nä ö", "de"), (7, "\x01 ... ,;", "de"), (5, "old trees " * 300, "en"),
    (None, "a b c d e f g h i j k l m n o p " * 9, "und"), (8, SENTENCE.upper(), "en"),
]
ITEMS = [
    (1, "on old trees and old trees grow RED apples red"), (2, "Old-trees!"), (3, None), (4, "?!"), (5, "old trees " * 20),
    (12, "grow on old trees AND old trees grow red apples red apples never"), (1, "ä ö"), (7, "k l m n o p a b c d"),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 3, "x") for row in TEXTS],
                                 "doc_id long, text string, lang string, n_words int, phrase string").repartition(3)


@pytest.mark.parametrize("chunk_words", [1, 3, 64])
def test_chunks_hold_every_phrase_once(chunk_words):
    texts = [(text or "").encode() for _, text, _ in TEXTS]
    found = list(collocations.chunks(texts, 4, chunk_words))
    block = collocations.Block(b"\n".join([*found, b""]), np.array([len(c) + 1 for c in found]), 5)
    counted = Counter()
    for length in range(1, 6):
        for i in np.flatnonzero(block.phrases(length)[1]).tolist():
            counted[block.text(i, length)] += 1
    expected = Counter()
    for _, text, _ in TEXTS:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    assert counted == expected


def test_collocations_match_a_count_of_all_phrases(docs):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang in TEXTS:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 3}
        inside = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        best = []
        for p, a in frequent.items():
            if inside[p] < a:
                cuts = [(1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), left, right))
        expected += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(best)[:4], 1)]
    found = collocations.strongest(collocations.collocations(docs, least=3), 4)
    rows = found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert len(expected) > 8
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_no_collocations_without_texts(docs):
    assert collocations.strongest(collocations.collocations(docs.limit(0))).count() == 0


@pytest.mark.parametrize("part_bytes", [8_000_000, 60])
def test_benchmark_passages_match_window_by_window_comparison(spark, docs, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = words(text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[i:i + 10])].add(str(item))
    expected = []
    for doc, text, _ in TEXTS:
        w, hit, items = words(text), set(), set()
        for window, held_by in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= held_by
        expected.append((str(doc), len(w), sorted(hit), sorted(items)))
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = [(str(r.doc_id), r.n_words, [i for a, b in zip(r.starts, r.ends) for i in range(a, b)], r["items"])
             for r in decontamination.passages(docs, benchmark).collect()]
    assert sum(bool(r[2]) for r in expected) >= 6
    assert sorted(found) == sorted(expected)


def test_empty_benchmark_and_empty_documents(spark, docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.passages(docs, benchmark.limit(0)).where("size(items) > 0 or size(starts) > 0").count() == 0
    assert decontamination.passages(docs.limit(0), benchmark).count() == 0
