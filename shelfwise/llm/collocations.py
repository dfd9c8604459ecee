"""Phrases whose words hold together, counted by prefix-free parsing.

Texts are cut into chunks wherever the next ``longest - 1`` words hash to a
trigger; those words close one chunk and open the next.  Equal texts are thus cut
alike, and the distinct chunks with their frequencies form a dictionary.  Phrases
are counted inside distinct chunks only, weighed by frequency; a phrase that
starts in the words that two chunks share counts for the second one.

Phrases grow word by word.  A phrase can only reach ``least`` occurrences if both
of its parts without one end do, so others are left out of the next count; they
are recognised by a bitmap of fixed size, which may let some pass but loses none.

Words stand between blanks and tabs, A-Z in lower case; phrases never cross the
marks ``.,;:!?`` or line ends.  Phrases are known by 64-bit hashes until their
text is read from a chunk that holds them.  Every language is counted by itself,
and a null one is ``und``.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import blocks as B
from shelfwise.llm import words as W
from shelfwise.session import join_small

LONGEST = 5
LEAST = 100
CHUNK_WORDS = 64
GROUP_ENTRIES = 2_000_000
FILTER_BITS = 26
BLANK, END = 32, 10
# A-Z in lower case, tabs as blanks, and marks and line ends as line ends.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else BLANK if c == 9 else END if c in b".,;:!?\n\v\f\r" else c for c in range(256))


def find_words(raw: bytes, sizes: np.ndarray) -> tuple[np.ndarray, W.Words]:
    data = np.frombuffer(raw, dtype="u1")
    return data, W.find_words(data, sizes, (data == BLANK) | (data == END))


def chunks(texts: list[bytes], overlap: int, chunk_words: int = CHUNK_WORDS) -> Iterator[bytes]:
    """Overlapping chunks of all texts; the last one of a text ends with a line end, the others with a word."""
    raw = b"\n".join([*texts, b""]).translate(NORMAL)
    sizes = np.array([len(t) + 1 for t in texts])
    words = find_words(raw, sizes)[1]
    last = np.cumsum(words.counts)
    at = B.inside(words.counts, overlap)
    at = at[B.run_hashes(words.hash, overlap)[at] % np.uint64(chunk_words) == 0]
    heads = np.unique(np.concatenate([at, (last - words.counts)[words.counts > 0]]))
    text = np.searchsorted(last, heads, side="right")
    stop = np.cumsum(sizes)[text]
    inner = np.flatnonzero(np.diff(text) == 0)
    stop[inner] = words.end[heads[inner + 1] + overlap - 1]
    for a, b in zip(words.start[heads].tolist(), stop.tolist()):
        yield raw[a:b]


class Block:
    """Words of a block of chunks, each of which is followed by a line end."""

    def __init__(self, raw: bytes, sizes: np.ndarray, longest: int):
        self.raw = raw
        data, self.words = find_words(raw, sizes)
        counts = self.words.counts
        own = counts - np.where(data[np.cumsum(sizes) - 2] == END, 0, longest - 1)
        self.chunk = np.repeat(np.arange(len(counts)), counts)
        # the words that a chunk shares with the next one count there
        self.own = np.arange(len(self.chunk)) < np.repeat(np.cumsum(counts) - counts + own, counts)
        breaks = np.zeros(len(self.chunk) + 1, dtype="i4")
        breaks[np.searchsorted(self.words.start, np.flatnonzero(data == END))] = 1
        self.piece = np.cumsum(breaks[:-1])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``length`` consecutive words, and whether these are a phrase that counts here."""
        found = B.run_hashes(self.words.hash, length)
        n = len(found)
        return found, self.own[:n] & (self.piece[:n] == self.piece[length - 1:][:n])

    def text(self, at: int, length: int) -> str:
        places = zip(self.words.start[at:at + length].tolist(), self.words.end[at:at + length].tolist())
        return b" ".join(self.raw[a:b] for a, b in places).decode("utf-8")


def dictionary(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Distinct chunks of each language in blocks: ``lang, block, text, sizes, times, n_words``.

    ``n_words`` counts the words of all texts, not of distinct chunks.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                texts = rows["raw"].tolist()
                for part in W.slices(texts):
                    found = Counter(chunks(texts[part], longest - 1))
                    yield pd.DataFrame({"lang": lang, "chunk": list(found), "n": list(found.values())})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[pd.DataFrame]] = {}
        size: Counter = Counter()
        number = 0

        def packed(lang: str) -> pd.DataFrame:
            nonlocal number
            rows = pd.concat(held.pop(lang))
            del size[lang]
            number += 1
            text, times = b"\n".join([*rows["chunk"], b""]), rows["n"].to_numpy("i8")
            sizes = rows["chunk"].map(len).to_numpy("u4") + np.uint32(1)
            block = Block(text, sizes, longest)
            return pd.DataFrame({"lang": [lang], "block": [TaskContext.get().partitionId() << 32 | number], "text": [text],
                                 "sizes": [sizes.tobytes()], "times": [times.tobytes()],
                                 "n_words": [int(times[block.chunk[block.own]].sum())]})

        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                held.setdefault(lang, []).append(rows)
                size[lang] += int(rows["chunk"].map(len).sum())
            most = W.BLOCK_BYTES if size.total() < 4 * W.BLOCK_BYTES else 0
            yield from map(packed, [lang for lang, n in size.items() if n > most])
        yield from map(packed, list(held))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    found = texts.mapInPandas(parse, "lang string, chunk binary, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))
    return B.stored(found.mapInPandas(pack, "lang string, block long, text binary, sizes binary, times binary, n_words long"),
                    "chunks")


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits that are set where the first ``FILTER_BITS`` bits of a ``hash`` point."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros((1 << FILTER_BITS) // 8, dtype="u1")
    for row in rows:
        bits = np.frombuffer(row["bits"], dtype="u1")
        out[(row["bucket"] - 1) * len(bits):][:len(bits)] = bits
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1")) & 1 == 1


def frequent_phrases(blocks: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, hash, length, n, block`` of phrases up to ``longest`` words that occur ``least`` times; ``block`` holds one."""
    spark = blocks.sparkSession
    groups = (blocks.agg(F.sum("n_words")).first()[0] or 0) // GROUP_ENTRIES + 1

    def level(length: int, parts) -> DataFrame:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in (r for batch in batches for r in batch.itertuples()):
                block = Block(row.text, np.frombuffer(row.sizes, dtype="u4"), longest)
                keys, valid = block.phrases(length)
                if parts is not None:
                    likely = marked(parts.value, block.phrases(length - 1)[0])
                    valid &= likely[:-1] & likely[1:]
                times = np.frombuffer(row.times, dtype="i8")[block.chunk[:len(keys)]]
                for one in (True, False):  # most chunks occur once, and sorting without their weights is faster
                    at = np.flatnonzero(valid & ((times == 1) == one))
                    if not len(at):
                        continue
                    order = None if one else np.argsort(keys[at])
                    own = np.sort(keys[at]) if one else keys[at][order]
                    heads = np.flatnonzero(np.diff(own, prepend=~own[:1]))
                    n = np.diff(heads, append=len(own)) if one else np.add.reduceat(times[at][order], heads)
                    own = own[heads]
                    group = ((own >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype("i8")
                    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
                    yield pd.DataFrame({"lang": row.lang, "group": group[cuts[:-1]], "block": row.block,
                                        "keys": [own[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                                        "counts": [n[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

        def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            keys, n = (np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in (("keys", "u8"), ("counts", "i8")))
            block = np.repeat(rows["block"].to_numpy(), rows["keys"].map(len) // 8)
            order = np.argsort(keys)
            heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            n = np.add.reduceat(n[order], heads)
            found = order[heads[n >= least]]
            return pd.DataFrame({"lang": key[0], "hash": keys[found].view("i8"), "length": length, "n": n[n >= least],
                                 "block": block[found]})

        counted = blocks.mapInPandas(count, "lang string, group long, block long, keys binary, counts binary")
        return B.stored(counted.groupBy("lang", "group").applyInPandas(
            total, "lang string, hash long, length int, n long, block long"), "phrases")

    found = [level(1, None)]
    for length in range(2, longest + 1):
        found.append(level(length, spark.sparkContext.broadcast(bitmap(found[-1]))))
    return B.stored(reduce(DataFrame.union, found), "counts")


def read_phrases(blocks: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """``lang, hash, phrase`` with the hashes of its parts: ``left`` and ``right`` of each cut, and ``inner`` ones."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            block = Block(row.text, np.frombuffer(row.sizes, dtype="u4"), longest)
            runs = [B.run_hashes(block.words.hash, k).view("i8") for k in range(1, longest + 1)]
            wanted, out = np.sort(row.hashes), []
            for length in range(2, longest + 1):
                keys, valid = block.phrases(length)
                at = np.flatnonzero(valid)
                own = keys[at].view("i8")
                near = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
                at = at[wanted[near] == own]
                for i in at[np.unique(keys[at], return_index=True)[1]].tolist():
                    out.append((row.lang, runs[length - 1][i], block.text(i, length),
                                [runs[k - 1][i] for k in range(1, length)],
                                [runs[length - k - 1][i + k] for k in range(1, length)],
                                [runs[k - 1][j] for k in range(2, length) for j in range(i, i + length - k + 1)]))
            yield pd.DataFrame(out, columns=["lang", "hash", "phrase", "left", "right", "inner"])

    wanted = phrases.where("length > 1").groupBy("block").agg(F.collect_list("hash").alias("hashes"))
    return join_small(blocks.select("lang", "block", "text", "sizes"), B.stored(wanted, "wanted"), "block").mapInPandas(
        read, "lang string, hash long, phrase string, left array<long>, right array<long>, inner array<long>")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for phrases of two to ``longest`` words that occur ``least`` times.

    ``a`` counts the phrase, ``n`` all words of its language.  Of its cuts in two,
    the one with the lowest ``score``, 1000 a n / (l r) rounded down, gives the
    counts ``l`` and ``r`` of the parts; ties go to the shortest first part.
    Phrases that only occur inside a longer one are left out.
    """
    blocks = dictionary(docs, longest)
    counts = frequent_phrases(blocks, longest, least)
    phrases = B.stored(read_phrases(blocks, counts, longest).join(
        counts.select("lang", "hash", F.col("n").alias("a")), ["lang", "hash"]), "candidates")
    part = lambda name: counts.select("lang", F.col("hash").alias(f"{name}_hash"), F.col("n").alias(name))
    n = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    cuts = phrases.select("lang", "hash", "a", F.posexplode(F.arrays_zip("left", "right")).alias("cut", "parts")).select(
        "lang", "hash", "a", "cut", F.col("parts.left").alias("l_hash"), F.col("parts.right").alias("r_hash"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    joined = join_small(cuts.join(part("l"), ["lang", "l_hash"]).join(part("r"), ["lang", "r_hash"]), n, "lang")
    scored = joined.withColumns({"top": (whole("a") * whole("n") * 1000).cast("decimal(38,0)"),
                                 "under": (whole("l") * whole("r")).cast("decimal(38,0)")})
    best = (scored.withColumn("score", F.expr("top div under")).groupBy("lang", "hash")
            .agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("best")))
    longer = (phrases.select("lang", F.col("a").alias("longer"), F.explode("inner").alias("hash"))
              .groupBy("lang", "hash").agg(F.max("longer").alias("longer")))
    return (phrases.select("lang", "hash", "phrase", "a").join(longer, ["lang", "hash"], "left")
            .where("longer is null or longer < a").join(best, ["lang", "hash"])
            .select("lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score"))


def strongest(found: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` collocations of each language with the highest scores, ranked from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
