"""Licence scan with a positional index of rare tokens.

Each licence template is a key phrase.  Its rarest words in the corpus are its
index entries, with their positions in the phrase.  A text's occurrences of
those words vote for the place where the phrase would start; places on which
all entries of a template agree are then checked word by word.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case.  Null texts have no words; repeated rows get equal rows; without
rows the result is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Names of licences as they are cited: phrase, label.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Further names, and mandatory phrases of the licence texts themselves: phrase, label.
TEXTS = (
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("bsd license", "bsd"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-text"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("you may not use this file except in compliance with the license", "apache-notice"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc0 1 0 universal", "cc0"),
)
ENTRIES = 2


def _words(text: Column) -> Column:
    # lower() turns the Kelvin sign into an ASCII k; kappa keeps it a letter beyond ASCII.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("κ")))
    return F.filter(F.split(plain, BREAK), lambda w: w != "")


def _starts_by(word: str, position: int) -> Column:
    """Where a phrase with ``word`` at ``position`` would start, by the occurrences in ``_hits``."""
    return F.transform(F.filter("_hits", lambda hit: hit["w"] == word), lambda hit: hit["i"] - position)


def rarity(docs: DataFrame, templates) -> dict[str, int]:
    """In how many texts each template word occurs; at most one number per template word."""
    vocabulary = sorted({w for phrase, _ in templates for w in phrase.split()})
    found = F.array_distinct(F.filter("_words", lambda w: w.isin(vocabulary)))
    rows = (docs.select(_words(F.col("text")).alias("_words")).select(F.explode(found).alias("word"))
            .groupBy("word").count().collect())
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in rows}


def scan(docs: DataFrame, names=NAMES, texts=TEXTS, entries: int = ENTRIES) -> DataFrame:
    """Licence places of each whole text.

    Returns ``doc_id, n_words``; ``base``, the places of ``names`` as an array of
    (label, start word); ``extra``, those of ``texts``; and ``score``, which is 0
    without a place and nears 1 with their number.
    """
    templates = [*names, *texts]
    count = rarity(docs, templates)
    index = []
    for phrase, label in templates:
        words = phrase.split()
        places = sorted(range(len(words)), key=lambda k: (count[words[k]], k))[:entries]
        index.append((label, words, places))
    anchors = sorted({words[k] for _, words, places in index for k in places})

    tokens = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    hits = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("w"), i.alias("i")))),
                    lambda hit: hit.isNotNull())
    hit = tokens.withColumn("_hits", hits)

    def starts(words: list[str], places: list[int]) -> Column:
        votes = reduce(F.array_intersect, [_starts_by(words[k], k) for k in places])

        def agrees(start: Column) -> Column:
            same = start >= 0
            for k, word in enumerate(words):
                same = same & (F.get(F.col("_words"), start + k) == word)
            return F.coalesce(same, F.lit(False))
        return F.filter(F.array_distinct(votes), agrees)

    def labelled(label: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(F.lit(label).alias("label"), s.cast("long").alias("start")))

    def places(part) -> Column:
        found = [labelled(label, starts(words, at)) for label, words, at in part]
        none = F.array().cast("array<struct<label:string,start:bigint>>")
        return F.when(F.size("_hits") > 0, F.concat(*found)).otherwise(none)

    located = hit.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                         places(index[:len(names)]).alias("base"), places(index[len(names):]).alias("extra"))
    return located.withColumn("score", 1 - F.pow(F.lit(0.5), F.size("base") + F.size("extra")))
