"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, so verdicts of
old and new policies, and what a policy would keep without one of its rules,
come from the bits alone and need no further look at the texts.

A null text counts as one without words; repeated rows get equal rows; without
rows the ledger is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\v\f\r"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

# Rules by bit number: name, and when a document fails.  New rules go at the end.
RULES = (
    ("few_words", lambda: F.col("n_words") < 10),
    ("repeated_words", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    ("symbols", lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words")),
    ("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 40 * F.col("n_lines")),
    ("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    ("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)
BASE = ("few_words", "repeated_words")
POLICIES = {
    "1": BASE,
    "2": (*BASE, "symbols", "repeated_lines"),
    "3": (*BASE, "symbols", "repeated_lines", "short_words", "long_words"),
}
LATEST = "3"


def mask(names) -> int:
    """The bits of the named rules."""
    bit = {name: 1 << k for k, (name, _) in enumerate(RULES)}
    return sum(bit[name] for name in names)


def _join_hashes(left: str, right: str, apart: int) -> Column:
    """Hashes of each entry of ``left`` with the entry ``apart`` places on in ``right``."""
    return F.zip_with(F.slice(left, 1, F.greatest(F.size(right) - apart, F.lit(0))),
                      F.slice(right, apart + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the measurements of each whole text.

    Windows are compared by 64-bit hashes within one text.  Only texts with a
    repeated window sort their windows to find the places.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    inner = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(
        "doc_id",
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_BREAK)).alias("_words"),
        F.length(F.regexp_replace(text, WORD_BREAK, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    hashed = base.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, F.transform("_words", lambda w: F.xxhash64(w))).alias("_h"))
    # a window of five words is two pairs and a fifth word
    windowed = (hashed.withColumn("_pair", _join_hashes("_h", "_h", 1))
                .withColumn("_four", _join_hashes("_pair", "_pair", 2))
                .withColumn("_win", _join_hashes("_four", "_h", WINDOW - 1)).drop("_h", "_pair", "_four"))
    ordered = F.sort_array(F.transform("_win", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size("_win") > F.size(F.array_distinct("_win"))
    sorted_ = windowed.withColumn("_sorted", F.when(repeats, ordered)).drop("_win")
    near = lambda j: F.get(F.col("_sorted"), j)["h"]
    starts = F.sort_array(F.filter(F.transform(
        "_sorted", lambda x, j: F.when((x["h"] == near(j + 1)) | ((j > 0) & (x["h"] == near(j - 1))), x["i"])),
        lambda i: i.isNotNull()))
    placed = sorted_.withColumn("_starts", F.when(F.col("_sorted").isNotNull(), starts)).drop("_sorted")
    # every start adds the words up to the next start, at most a window
    covered = F.aggregate(
        F.transform("_starts", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), j + 1) - i,
                                                                              F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements with ``failures``, one bit per rule in the order of ``RULES``."""
    bits = [F.when(fails(), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, fails) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total.cast("long"))


def passes(policy: str = LATEST) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str = LATEST) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by failure pattern, of which there are at most
    two to the number of rules.
    """
    whole = mask(POLICIES[policy])
    patterns = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(whole)).alias("pattern"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit"))
                                for name in POLICIES[policy]])).alias("r")
    return (patterns.select("pattern", "n", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
