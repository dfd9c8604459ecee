"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words from its weight, at most
``max_repeats`` times what it holds.  The targets are cut into blocks of equal
size, small enough for the smallest target to be many blocks, and the blocks are dealt out by highest quotients: first to sources, then
to the shards of each source.  Within a shard, documents stand in a seeded
random order, and its blocks are read from that order, going round again when
the quota exceeds the shard.

Null texts and texts without words have size 0 and give 0 words.  A null source
is a source of its own.  Repeated rows are documents of their own; their order
within a shard does not change what they add up to.  Without rows the result is
empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 256
# Blocks that the source with the smallest target gets at least, as far as words allow.
BLOCKS_OF_SMALLEST = 16
SHARD_WORDS = 1_000_000


def word_count(text) -> F.Column:
    """Number of words between blanks, tabs and line ends; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(totals: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: all words shared out by weight, none above its limit.

    ``totals`` has one row per source.  Weights repeat over the sources in code
    point order, null last.  With sources sorted by limit over weight, the
    common level is the highest of ``(words left) / (weight left)`` along that
    order: sources before the peak are full, the rest get level times weight.
    """
    w = F.array(*[F.lit(float(x)) for x in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn("_w", F.get(w, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (weighted.withColumn("_limit", limit).withColumn("_room", limit / F.col("_w"))
              .withColumn("_full", F.sum("_limit").over(by_room) - F.col("_limit"))
              .withColumn("_left", F.sum("_w").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_all", F.sum("source_size").over(everything)))
    level = F.max((F.col("_all") - F.col("_full")) / F.col("_left")).over(everything)
    return levels.select("source", "source_size",
                         F.least("_limit", level * F.col("_w")).cast("double").alias("target"))


def apportion(shares: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Deal ``seats`` to ``shares`` by the highest quotients ``share / (2 held + 1)``.

    No party gets more than its limit.  The quotients above a level number
    ``floor(share / (2 level) + 1/2)``, so the level is found by halving; what
    is then left (ties at the level) goes to the highest next quotients.
    """
    shares = np.asarray(shares, dtype="f8")
    limits = np.asarray(limits, dtype="i8")
    seats = int(min(seats, limits.sum()))
    if seats <= 0:
        return np.zeros(len(shares), dtype="i8")
    held = lambda level: np.minimum(limits, np.floor(shares / (2 * level) + 0.5)).astype("i8")
    low, high = 1e-12, 2 * float(shares.max()) + 1
    for _ in range(200):
        mid = (low * high) ** 0.5 if low > 0 else high / 2
        if held(mid).sum() > seats:
            low = mid
        else:
            high = mid
    out = held(high)
    while (left := seats - int(out.sum())) > 0:
        quotients = np.where(out < limits, shares / (2 * out + 1), -1.0)
        best = np.argsort(-quotients, kind="stable")[:left]
        best = best[quotients[best] >= 0]
        out[best] += 1
    return out


def _shard_quotas(max_repeats: int):
    def quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        block = int(rows["block"].iloc[0])
        size = rows["shard_size"].to_numpy()
        limits = -(-size * max_repeats // block)
        rows["quota"] = np.minimum(apportion(size, int(rows["blocks"].iloc[0]), limits) * block, size * max_repeats)
        return rows[["source", "shard", "shard_size", "quota"]]
    return quotas


def _source_blocks(most: int):
    def blocks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        target = rows["target"].to_numpy()
        smallest = target[target > 0].min(initial=most * BLOCKS_OF_SMALLEST)
        rows["block"] = block = max(1, min(most, int(smallest) // BLOCKS_OF_SMALLEST))
        rows["blocks"] = apportion(target, round(target.sum() / block), np.ceil(target / block).astype("i8") + 1)
        return rows[["source", "source_size", "target", "blocks", "block"]]
    return blocks


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes of a document, repeats
    included.  Only sizes travel between tasks, never texts.  The tables of
    sources and shards have a row per source and per ``shard_words`` words.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cut_lineage(source_targets(totals, weights, max_repeats).withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(
        _source_blocks(block_words), "source string, source_size long, target double, blocks long, block long"))

    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    n_shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    placed = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("doc_id", "d.source", "size", "source_size", "target", "blocks", "block", order.alias("_order"))
              .withColumn("shard", F.pmod(F.xxhash64("_order"), n_shards)))
    quotas = (placed.groupBy("source", "shard", "blocks", "block").agg(F.sum("size").alias("shard_size"))
              .groupBy("source").applyInPandas(_shard_quotas(max_repeats),
                                               "source string, shard long, shard_size long, quota long"))
    in_shard = Window.partitionBy("p.source", "p.shard").orderBy("_order", "doc_id", "size")
    end = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0))
    held = F.greatest(F.lit(1), F.col("shard_size"))
    rounds = F.floor(F.col("quota") / held)
    rest = F.col("quota") - rounds * held
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_end") - F.col("size"))))
    return (placed.alias("p").join(quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source"))
                                   & (F.col("p.shard") == F.col("q.shard")))
            .select("doc_id", "p.source", "size", "source_size", "target", "shard_size", "quota", end.alias("_end"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (rounds * F.col("size") + part).cast("long").alias("taken")))
