"""Helpers for operators that work on blocks of texts as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh64_intdigest

from shelfwise.session import scratch_path

BLOCK_BYTES = 6_000_000
BATCH_TEXTS = 1000
# Stands for a null document id: after all others.
NULL_ID = np.iinfo("i8").max
MIX = np.uint64(0x9E3779B97F4A7C15)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches that stay small however long they are: each is held several times."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a table in the shared folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_groups(df: DataFrame) -> int:
    """Number of groups for work that is dealt out by hash."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_key() -> Column:
    """The document id as an integer, null last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_ID)))


def raw_texts(docs: DataFrame) -> DataFrame:
    """``doc`` and ``raw``, the whole text in UTF-8; empty for null."""
    return docs.select(doc_key().alias("doc"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))


def text_marks(texts: list[bytes]) -> np.ndarray:
    """Hashes that tell texts with one id apart, equal to Spark's ``xxhash64`` of the bytes."""
    return np.fromiter((xxh64_intdigest(raw, 42) for raw in texts), dtype="u8", count=len(texts)).view("i8")


def key_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of each pair among the distinct pairs in order."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    out = np.empty(len(order), dtype="i8")
    out[order] = np.cumsum((np.diff(a, prepend=a[:1]) != 0) | (np.diff(b, prepend=b[:1]) != 0))
    return out


def blocks(batches: Iterator[pd.DataFrame], size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Documents and texts in blocks of about ``size`` bytes, or one longer text."""
    docs: list[int] = []
    texts: list[bytes] = []
    held = 0
    for batch in batches:
        for doc, raw in zip(batch["doc"].tolist(), batch["raw"]):
            if texts and held + len(raw) > size:
                yield np.array(docs, dtype="i8"), texts
                docs, texts, held = [], [], 0
            docs.append(doc)
            texts.append(raw)
            held += len(raw)
    if texts:
        yield np.array(docs, dtype="i8"), texts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words in each text."""
    sizes, hashes = [], []
    for raw in texts:
        words = raw.split()
        sizes.append(len(words))
        hashes.append(np.fromiter(map(xxh3_64_intdigest, words), dtype="u8", count=len(words)))
    return np.concatenate(hashes), np.array(sizes, dtype="i8")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    out = values * MIX
    out ^= out >> np.uint64(32)
    out *= MIX
    return out ^ (out >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive entries, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype="u8")
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= MIX
        out += hashes[k:k + n]
    return mixed(out)


def inside(sizes: np.ndarray, length: int) -> np.ndarray:
    """Places where ``length`` entries start that belong to one text, given the texts' sizes."""
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(ends[-1] if len(ends) else 0)
    return np.flatnonzero(room >= length)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers with their low halves first, so that small values compress well."""
    halves = values.astype("<u4").view("<u2")
    return halves[::2].tobytes() + halves[1::2].tobytes()


def unpack(raw: bytes) -> np.ndarray:
    low, high = np.frombuffer(raw, dtype="<u2").reshape(2, -1).astype("u4")
    return low | high << np.uint32(16)


def low_bytes(values: np.ndarray, n: int) -> bytes:
    """The ``n`` lowest bytes of 64-bit values: all highest ones first, then the next."""
    return np.ascontiguousarray(values).view("u1").reshape(-1, 8)[:, n - 1::-1].T.tobytes()


def from_low_bytes(raw: bytes, n: int) -> np.ndarray:
    out = np.zeros((len(raw) // n, 8), dtype="u1")
    out[:, n - 1::-1] = np.frombuffer(raw, dtype="u1").reshape(n, -1).T
    return out.view("u8").ravel()


def cover(starts: np.ndarray, length: int) -> np.ndarray:
    """Runs ``(start, end)`` covered by windows of ``length`` at sorted ``starts``."""
    if not len(starts):
        return np.empty((0, 2), dtype="i8")
    starts = starts.astype("i8")
    cuts = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, len(starts) - 1]] + length], axis=1)
