"""Corpus operators on small rows, against row-by-row versions.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shelfwise.llm import (blocks, bpe, byte_repeats, jaccard_join, licences, mixing, passages, quality_rules, queries,
                           token_files, toxicity)

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
TEXTS = [
    (0, f"start {PASSAGE} end", "a"), (1, f"other words {PASSAGE}", "a"), (2, None, None), (3, "", "b"),
    (4, f"start {PASSAGE} end", None), (5, "short text", "b"), (6, "Short TEXT", "b"), (7, "x" * 3000, "c"),
    (8, "ab " * 900, "c"), (9, " \t\n  spaces \n\n\n and\r\n lines  ", "c"), (10, f"{PASSAGE} {PASSAGE}", "a"),
    (11, "é ü 日本 🙂 <|endoftext|> don't we'll\n \nx", "a"), (5, "short text", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # the further columns have the names that operators use for results of their own
    return spark.createDataFrame([(*row, 1.5, 7) for row in TEXTS],
                                 "doc_id long, text string, source string, score double, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def words(text):
    return (text or "").encode().split()


def test_passages_match_window_by_window_comparison(docs, empty):
    first = {}
    for doc, text, _ in sorted(TEXTS, key=lambda r: r[0]):
        w = words(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc)
    for row in passages.remove_repeats(docs).select("doc_id", "text", "n_words", "n_removed", "size").collect():
        w = words(next(t for d, t, _ in TEXTS if d == row.doc_id))
        keep = [True] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < row.doc_id:
                keep[i:i + 13] = [False] * 13
        assert row.text.encode() == b" ".join(x for x, k in zip(w, keep) if k)
        assert (row.n_words, row.n_removed, row.size) == (len(w), keep.count(False), 7)
    assert passages.remove_repeats(empty).count() == 0


def test_byte_repeats_match_string_by_string_comparison(spark, empty):
    rows = [(0, "a" * 500), (1, f"x{PASSAGE}{PASSAGE[:30]}y"), (2, PASSAGE * 3), (3, None), (4, "é" * 120),
            (5, "k" + "é" * 120), (6, f"q{PASSAGE}{PASSAGE[:29]}")]
    seen, expected = set(), {}
    for doc, text in rows:
        raw = (text or "").encode()
        keep = np.ones(len(raw), dtype=bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                keep[i:i + 100] = False
            seen.add(raw[i:i + 100])
        expected[doc] = np.frombuffer(raw, dtype="u1")[keep].tobytes()
    found = byte_repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert byte_repeats.remove_repeats(empty).count() == 0


def test_repeats_are_cut_only_from_the_text_that_holds_them(spark):
    own = lambda name: " ".join(f"{name}{i}" for i in range(40))
    for doc in (None, 7):
        rows = [(0, f"{PASSAGE} {PASSAGE}"), (doc, f"{own('a')} {PASSAGE} {PASSAGE}"), (doc, own("b") + own("c")),
                (doc, own("d")), (doc, own("d"))]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
        expected = sorted([rows[0][1], own("a"), *(text for _, text in rows[2:])])
        assert sorted(r.text for r in passages.remove_repeats(docs).collect()) == expected
        kept = sorted(bytes(r.kept).decode() for r in byte_repeats.remove_repeats(docs).collect())
        assert [k for k in kept if k[0] in "bd"] == sorted(text for _, text in rows[2:])


def test_text_marks_equal_the_hash_of_the_engine(spark):
    texts = ["xyé"[n % 3] * n for n in range(100)]
    found = spark.createDataFrame(list(enumerate(texts)), "n long, text string").selectExpr(
        "n", "xxhash64(cast(text as binary)) as mark").orderBy("n").collect()
    assert [r.mark for r in found] == blocks.text_marks([t.encode() for t in texts]).tolist()


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_similarity_join_matches_all_pairs(spark, empty, length, percent):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 5000, 150)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, "A b"), (4, "a b c")]
    for doc in range(5, 90):  # edits of one text, of which many lie near the limit
        text = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 5)):
            text[at] = f"e{doc}-{at}"
        rows.append((doc, " ".join(text)))
    sets = {}
    for doc, text in rows:
        w = words((text or "").lower())
        sets[doc] = {tuple(w[i:i + length]) for i in range(max(len(w) - length + 1, 1))} if w else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = jaccard_join.similar(spark.createDataFrame(rows, "doc_id long, text string"), length, percent).collect()
    assert {r.doc: (r.size, r.component) for r in found} == {d: (len(sets[d]), root[d]) for d in sets}
    assert jaccard_join.similar(empty).count() == 0


def test_quality_measurements_and_ablation(docs, empty):
    entries = quality_rules.ledger(docs)
    rows = entries.collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = next(t for d, t, _ in TEXTS if d == row.doc_id) or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {j for i in range(len(w) - 4) if count[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
    mask = quality_rules.mask(quality_rules.POLICIES["2"])
    alone = {r.rule: (r.failed, r.rejected_alone) for r in quality_rules.ablation(entries, "2").collect()}
    bit = quality_rules.mask(["few_words"])
    assert alone["few_words"] == (sum(bool(r.failures & bit) for r in rows), sum(r.failures & mask == bit for r in rows))
    assert quality_rules.ledger(empty).count() == 0


def test_licence_places(spark, empty):
    rows = [(0, "The MIT License. mit-license"), (1, None), (2, "GNU General Public"), (3, "cc by cc BY-NC 4.0"),
            (4, "mit K license"), (5, "Redistribution and use in source and binary forms, with or without "
                                   "modification, are permitted")]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.label, p.start) for p in found[0].base] == [("mit", 1), ("mit", 3)]
    assert sorted(p.start for p in found[3].base) == [0, 2] and [p.label for p in found[3].extra] == ["cc-by-nc"]
    assert not found[1].base and not found[2].base and not found[4].base
    assert [p.label for p in found[5].extra] == ["bsd"] and found[1].score == 0
    assert licences.scan(empty).count() == 0


def test_small_sources_get_their_share_of_the_mix(spark):
    rows = [(i, "w " * 30, "large") for i in range(3000)] + [(10_000 + 10 * k + i, "a b c d", f"small{k:02}")
                                                          for k in range(60) for i in range(10)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.1)


def test_labelled_texts_are_chosen_by_hash(spark):
    rows = [(i, f"text {i % 40}" if i % 9 else None) for i in range(200)] + [(None, "no id"), (3, "another text with that id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(0, 190)], "doc_id long, toxic int")
    joined = docs.join(labels, "doc_id").where("toxic is not null").withColumn("h", toxicity.text_hash(7))
    expected = sorted({(r.h, r.toxic, r.text or "") for r in joined.collect()})[:25]
    found = toxicity.labelled_texts(docs, labels, 25).collect()
    assert sorted((r.text or "", r.toxic) for r in found) == sorted((text, toxic) for _, toxic, text in expected)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs, block_words=4).collect()
    assert len(rows) == len(TEXTS)
    by_source = collections.defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in rows))
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-9
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5), block_words=4).collect()))
    assert mixing.mix(empty).count() == 0


def test_apportionment_gives_the_highest_quotients():
    shares, seats = np.array([53.0, 24.0, 23.0, 0.0]), 7
    quotients = sorted(((s / (2 * k + 1), -i) for i, s in enumerate(shares) for k in range(9)), reverse=True)[:seats]
    expected = np.bincount([-i for _, i in quotients], minlength=4)
    assert mixing.apportion(shares, seats, np.full(4, 99)).tolist() == expected.tolist()


@pytest.fixture(scope="module")
def spec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_spec()


def test_byte_pairs_and_token_files_match_the_tokenizer(docs, empty, spec, tmp_path):
    tokenizer = Tokenizer.from_str(spec)
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids for d, t, _ in TEXTS}
    encoded = docs.select("doc_id", bpe.encode(docs["text"], spec).alias("ids"))
    for row in encoded.select("doc_id", "ids", bpe.decode(encoded["ids"], spec).alias("text")).collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids[row.doc_id]
        assert row.text == (next(t for d, t, _ in TEXTS if d == row.doc_id) or "")
    folder = f"file://{tmp_path}/tokens"
    rows = sorted(token_files.digests(token_files.write(docs, folder, spec, 2), folder, spec).collect(),
                  key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(d for d, _, _ in TEXTS)
    start = 0
    for row in rows:
        own = [*ids[row.doc_id], 2]
        assert (row.start, row.n_tokens) == (start, len(own))
        assert row.ids_crc32 == zlib.crc32(np.array(own, dtype="<u4").tobytes())
        start += len(own)
    folder = f"file://{tmp_path}/none"
    assert token_files.digests(token_files.write(empty, folder, spec, 2), folder, spec).count() == 0


def test_toxicity_tells_held_out_insults(spark, empty):
    rng = np.random.default_rng(5)
    plain = [f"word{i}" for i in range(60)]
    text = lambda bad: " ".join([*rng.choice(plain, 30), *(["you", "blorfnak"] if bad else [])])
    known = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)], "text string, toxic int")
    score = toxicity.fit(known)
    new = spark.createDataFrame([(i, text(i % 2)) for i in range(40)] + [(40, None), (41, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score(new).select("doc_id", "score").collect()}
    assert all((found[i] >= 0.3) == bool(i % 2) for i in range(40)) and all(0 <= s <= 1 for s in found.values())
    # so many copies of the text chosen first that they would fill the sample
    copies = known.orderBy(F.xxhash64(F.lit(7), "text")).limit(1).crossJoin(spark.range(3000)).select("text", "toxic")
    again = {r.doc_id: r.score for r in toxicity.fit(known.union(copies), max_rows=600)(new).select("doc_id", "score").collect()}
    assert all((again[i] >= 0.3) == bool(i % 2) for i in range(40))
    assert toxicity.fit(known.limit(0))(new).where("score = 0").count() == 42
    assert score(empty).count() == 0


def test_digest_of_empty_text_is_the_hash_of_nothing(docs):
    kept = byte_repeats.remove_repeats(docs).where("doc_id = 3").first()
    assert hashlib.sha256(kept.kept).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_signatures_of_long_sets_meet_and_tell_common_passages_apart():
    rng = np.random.default_rng(5)
    fresh = lambda n: rng.integers(0, 2**63, n).astype("u8")
    nodes = lambda *sets: [jaccard_join.signatures(np.unique(s), 80) for s in sets]
    for size in (5, 12, 40, 300, 2500):
        for _ in range(20):
            one = fresh(size)
            other = np.concatenate([one[size // 10:], fresh(size // 10)])  # a similarity of 0.8 or more
            signed = nodes(one, other)
            owners = np.repeat([1, 2], [len(s) for s in signed])
            assert jaccard_join.tied(np.concatenate(signed), owners).tolist() == [[1, 2]]
    passage = fresh(1000)
    signed = nodes(*[np.concatenate([passage, fresh(1000)]) for _ in range(30)])
    owners = np.repeat(np.arange(30), [len(s) for s in signed])
    assert len(jaccard_join.tied(np.concatenate(signed), owners)) == 0


def test_signatures_take_few_bytes_however_many_groups_they_are_dealt_to():
    entries = np.random.default_rng(1).integers(0, 2**63, (1, 3)).astype("u8")
    raw = jaccard_join.packed(entries, np.array([7]))
    signs, names = jaccard_join.unpacked(raw)
    assert len(raw) <= 25 and names.tolist() == [7] and (signs[0, 1:] == entries[0, 1:]).all()


def test_round_trip_equals_encoding_and_decoding(docs):
    spec = queries.tokenizer_spec()
    both = docs.select("doc_id", bpe.round_trip(docs["text"], spec).alias("both")).select("doc_id", "both.*")
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    ids = docs.select("doc_id", bpe.encode(docs["text"], spec).alias("ids"))
    apart = ids.select("doc_id", "ids", bpe.decode(ids["ids"], spec).alias("decoded"))
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, apart.collect()), key=str)
