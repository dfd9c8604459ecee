"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import stored


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``a, b``; the label is the component's smallest node.

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of links never grows, and the rounds are logarithmic in the longest
    path.  Links with themselves or with null are left out.
    """
    pairs = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u")
                   .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                   .distinct())
        pairs = stored(smaller, "links")
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("label")).union(roots)
