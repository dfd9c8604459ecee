"""Toxicity scores: boosted trees over a few dense features, calibrated.

The features are densities of a learned and a written lexicon, how close its
words stand to second-person pronouns, and rates of capitals, punctuation and
disguised spellings.  The learned lexicon holds words and word beginnings that
labelled toxic texts use far more often than clean ones.  Scores of the trees
are turned into probabilities by isotonic regression on rows that the trees
have not seen.

Fitting uses at most ``max_rows`` different labelled rows, chosen by a hash of their text;
scoring covers every row.  A null or empty text has features of 0 and gets a
score like any other.  Without both labels among the rows, every score is their
mean label, or 0 without rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

# Common English insults, as a start for the lexicon.
INSULTS = frozenset("""asshole bastard bitch clown crap creep cretin damn disgusting dumb dumbass fool freak filth fuck
garbage hate idiot imbecile jerk kill loser lunatic moron pathetic pig rat retard scum shit shut sick slut stupid suck
trash ugly useless vermin whore worthless wretched""".split())
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos te ti "
                "tus usted ustedes vosotros".split())
# Digits and signs written for the letters they look like.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"\S+")
DISGUISED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
NEAR = 5
MAX_ROWS = 12_000
MAX_LEXICON = 3_000
CHUNK = 1_000_000


def stems(word: str) -> set[str]:
    """The word and its beginnings of four to six letters, which end in ``-``."""
    return {word} | {word[:n] + "-" for n in (4, 5, 6) if len(word) > n}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text."""
    words = WORD.findall(text.lower())
    n = max(len(words), 1)
    weight: dict[str, float] = {}
    for word in set(words):
        found = max((lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        if found or word in INSULTS:
            weight[word] = found
    hits = [i for i, w in enumerate(words) if w in weight] if weight else []
    you = [i for i, w in enumerate(words) if w in YOU] if hits else []
    near, k = 0, 0
    for i in hits:
        while k < len(you) and you[k] < i - NEAR:
            k += 1
        near += k < len(you) and you[k] <= i + NEAR
    disguised = [t for t in TOKEN.findall(text) if DISGUISED.search(t)] if DISGUISED.search(text) else []
    hidden = sum(any(w in INSULTS or w in lexicon for w in WORD.findall(t.lower().translate(DISGUISES)))
                 for t in disguised)
    letters = sum(map(len, words)) or 1
    return [sum(weight[words[i]] for i in hits) / n, float(sum(weight[words[i]] for i in hits)),
            max(weight.values(), default=0.0), sum(words[i] in INSULTS for i in hits) / n,
            float(sum(words[i] in INSULTS for i in hits)), near / n, len(disguised) / n, float(hidden),
            sum(map(str.isupper, text)) / letters, (text.count("!") + text.count("?")) / n]


def _feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: features(t, lexicon))
    return array_to_vector(column(F.coalesce(text, F.lit(""))))


def learn_lexicon(labelled: DataFrame, max_size: int = MAX_LEXICON) -> dict[str, float]:
    """Words and word beginnings of ``text, toxic`` rows that speak for toxicity, with weights up to 1.

    Each partition counts its texts first, so a row per stem and partition is
    shuffled.  At most ``max_size`` entries reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(set().union(*map(stems, set(WORD.findall(text.lower())))))
        for toxic, counts in enumerate(seen):
            items = list(counts.items())
            for k in range(0, len(items), CHUNK):
                part = items[k:k + CHUNK]
                yield pd.DataFrame({"stem": [s for s, _ in part], "n": [n for _, n in part], "toxic": toxic})

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    counts = (labelled.mapInPandas(count, "stem string, n long, toxic int").groupBy("stem")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    ratio = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / clean)
    rows = (counts.where((F.col("bad") >= 5) & (ratio >= 15)).orderBy(F.desc("bad"), "stem").limit(max_size)
            .select("stem", "bad", "good").collect())
    return {r["stem"]: r["bad"] / (r["bad"] + r["good"] + 1) for r in rows}


def text_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce("text", F.lit("")))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, seed: int = 7) -> DataFrame:
    """``text, toxic`` of the labelled documents that ``fit`` would choose among all of them.

    ``labels`` has ``doc_id, toxic`` rows.  Only ids and hashes are shuffled; the
    texts of the chosen documents, at most ``max_rows``, are read afterwards.
    """
    hashes = docs.select("doc_id", text_hash(seed).alias("_h"))
    chosen = cut_lineage(hashes.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
                         .groupBy("_h", "toxic").agg(F.min("doc_id").alias("doc_id")).orderBy("_h", "toxic").limit(max_rows))
    texts = docs.select("doc_id", "text", text_hash(seed).alias("_h"))
    return texts.join(F.broadcast(chosen), ["doc_id", "_h"]).select("text", "toxic")


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS, seed: int = 7):
    """Learn from ``text, toxic`` rows; returns a function that scores
    a table with a ``text`` column, adding the column ``score``.

    A hash of the text deals the rows into thirds: for the lexicon, the trees
    and the calibration.  Rows without a label are left out.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"),
                                                      F.col("toxic").cast("int").alias("toxic"))
    hashed = rows.withColumn("_h", text_hash(seed))
    # copies count once
    sample = cut_lineage(hashed.dropDuplicates(["_h", "toxic"]).orderBy("_h", "toxic").limit(max_rows)
                         .withColumn("_part", F.pmod(F.shiftright("_h", 8), F.lit(3))))
    lexicon = learn_lexicon(sample.where("_part = 0"))
    learning = cut_lineage(sample.where("_part > 0").select(
        _feature_column(F.col("text"), lexicon).alias("features"), F.col("toxic").cast("double").alias("label"), "_part"))
    trees, checks = learning.where("_part = 1"), learning.where("_part = 2")
    if any(part.select("label").distinct().count() < 2 for part in (trees, checks)):
        mean = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return lambda docs: docs.withColumn("score", F.lit(float(mean)))
    weighted = trees.withColumn("weight", F.when(F.col("label") == 1, 3.0).otherwise(1.0))
    model = GBTClassifier(maxIter=15, maxDepth=3, seed=seed, weightCol="weight").fit(weighted)
    raw = lambda scored: scored.withColumn("_p", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="_p", labelCol="label", predictionCol="score").fit(
        raw(model.transform(checks)).select("_p", "label"))

    def score(docs: DataFrame) -> DataFrame:
        scored = raw(model.transform(docs.withColumn("features", _feature_column(F.col("text"), lexicon))))
        calibrated = steps.transform(scored)
        # the calibration has flat steps; a little of the trees' own order keeps ranks apart
        return calibrated.withColumn("score", 0.98 * F.col("score") + 0.02 * F.col("_p"))
    return score
