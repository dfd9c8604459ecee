"""Corpus queries: each applies one operator to a whole table and returns its digest.

Every function takes (spark, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (blocks, bpe, byte_repeats, collocations, decontamination, jaccard_join, licences, mixing, neighbours,
                           passages, quality_rules, token_files, toxicity)
from shelfwise.session import scratch_path
from shelfwise.sources.tables import load_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_spec(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids to flat files and describe what they hold."""
    folder = scratch_path(spark, "token-files")
    spec = tokenizer_spec()
    shards = token_files.write(load_table(spark, tables, "documents"), folder, spec, end_id=2)
    return token_files.digests(shards, folder, spec)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = toxicity.labelled_texts(docs, load_table(spark, tables, "labels").where(~held_out))
    scored = toxicity.fit(known)(docs)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 13 words that documents with smaller ids hold."""
    left = passages.remove_repeats(load_table(spark, tables, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    linked = jaccard_join.similar(load_table(spark, tables, "documents"), length=3, percent=90)
    real = lambda c: F.when(F.col(c) != blocks.NULL_ID, F.col(c))
    return linked.select(real("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                         real("component").alias("component_id"))


def byte_string_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    left = byte_repeats.remove_repeats(load_table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(load_table(spark, tables, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    blocks.small_batches(spark)
    both = bpe.round_trip(F.col("text"), tokenizer_spec()).alias("_both")
    decoded = load_table(spark, tables, "documents").select("doc_id", both).select("doc_id", "_both.*")
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in each document, with the places of the named ones."""
    found = licences.scan(load_table(spark, tables, "documents"))
    starts = F.transform("base", lambda p: p["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, extra = (F.transform(c, lambda p: p["label"]) for c in ("base", "extra"))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.concat(base, extra)).alias("labels"), "score")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of the latest policy for each document."""
    entries = quality_rules.ledger(load_table(spark, tables, "documents"))
    base = F.col("failures").bitwiseAND(F.lit(quality_rules.mask(quality_rules.BASE))) != 0
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), (~base & quality_rules.passes()).alias("kept"), "failures")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mix(load_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark texts, and the texts they are from."""
    found = decontamination.passages(load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"))
    covered = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (covered > 0).alias("contaminated"))


def top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    found = collocations.collocations(load_table(spark, tables, "documents"))
    return collocations.strongest(found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
