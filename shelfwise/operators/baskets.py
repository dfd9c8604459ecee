"""Market-basket analysis: baskets, frequent itemsets, rules and also-bought lists.

Baskets are the distinct products of an order.  Frequent itemsets come from
MLlib's parallel FP-growth, which counts item support, then grows
conditional FP-trees per item group on executors; it never lists the pairs
inside a basket, so a large order costs a tree path, not a quadratic number
of rows.  ``N`` (the basket count behind the support threshold) includes
empty baskets, and an itemset is frequent when at least
``ceil(min_support * N)`` baskets hold it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import export_date

DEFAULT_MIN_SUPPORT = 0.001
ASSOC_TYPE = "ALSO_BOUGHT"
ASSOC_REASON = "Product Association Recommendation"


def build_baskets(lines: DataFrame, order: str = "order_id", item: str = "product_id") -> DataFrame:
    """``order_id, items, n_items``: the sorted distinct non-null items of each order.

    ``collect_set`` drops nulls and repeats, and is combined map-side before
    the shuffle on the order id.
    """
    return (lines.groupBy(F.col(order).alias("order_id"))
            .agg(F.array_sort(F.collect_set(item)).alias("items"))
            .withColumn("n_items", F.size("items").cast("int")))


def fit_fpgrowth(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                 min_confidence: float = 0.0, num_partitions: int | None = None) -> FPGrowthModel:
    """Fit FP-growth on the ``items`` column.

    ``num_partitions`` sets how many item groups grow conditional trees in
    parallel; by default it follows the input's partitioning.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence,
                  predictionCol="prediction")
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    return fp.fit(baskets.select("items"))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``items, freq`` with items sorted in binary string order."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """``antecedent, consequent, confidence, lift, support`` for every rule.

    For each frequent itemset S of two or more items and each y in S the rule
    is ``S - {y} -> y`` with ``confidence = freq(S) / freq(S - {y})``,
    ``support = freq(S) / N`` and ``lift = confidence / (freq({y}) / N)``.
    Every subset of a frequent itemset is frequent, so the antecedent's and
    the consequent's counts are found by equi-joins on the itemset table.
    """
    n = F.lit(float(n_baskets))
    big = itemsets.where(F.size("items") >= 2).select(
        "items", "freq", F.explode("items").alias("consequent"))
    rules = big.select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                       "consequent", F.col("freq").alias("both"))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq"))
    joined = rules.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("both") / F.col("ante_freq")
    return joined.select(
        "antecedent", "consequent",
        confidence.alias("confidence"),
        (confidence / (F.col("cons_freq") / n)).alias("lift"),
        (F.col("both") / n).alias("support"))


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent itemsets; ties by the item arrays in ascending order."""
    top = itemsets.orderBy(F.desc("freq"), F.asc("items")).limit(n)
    w = Window.orderBy(F.desc("freq"), F.asc("items"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items", "freq")


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The n rules of highest confidence; ties by support, antecedent, consequent."""
    order = [F.desc("confidence"), F.desc("support"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedent", "consequent", "confidence", "support")


def pair_partners(itemsets: DataFrame) -> DataFrame:
    """``item, partner`` for every frequent pair, in both directions."""
    pairs = itemsets.where(F.size("items") == 2)
    a, b = F.col("items")[0], F.col("items")[1]
    return pairs.select(a.alias("item"), b.alias("partner")).unionByName(
        pairs.select(b.alias("item"), a.alias("partner")))


def also_bought(itemsets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``items, prediction`` for every catalogue product.

    With confidence 0, b is recommended for a exactly when {a, b} is a
    frequent pair, so the list is the product's frequent partners, sorted;
    products without partners get an empty list.
    """
    partners = pair_partners(itemsets).groupBy("item").agg(
        F.array_sort(F.collect_set("partner")).alias("prediction"))
    products = catalogue.select(F.col("product_id").alias("item")).where(F.col("item").isNotNull())
    joined = products.join(partners, "item", "left")
    return joined.select(
        F.array(F.col("item")).alias("items"),
        F.coalesce(F.col("prediction"), F.array().cast("array<string>")).alias("prediction"))


def nonempty_predictions(predictions: DataFrame) -> DataFrame:
    """Products that have at least one recommendation."""
    return predictions.where(F.size("prediction") > 0)


def recommendation_pairs(predictions: DataFrame) -> DataFrame:
    """One ``product_id, recommended_product_id`` row per recommendation."""
    return predictions.select(F.col("items")[0].alias("product_id"),
                              F.explode("prediction").alias("recommended_product_id"))


def product_assoc_rows(pairs: DataFrame, as_of) -> DataFrame:
    """Rows for the store's product association table, all audit dates ``as_of``."""
    stamp = (as_of if not isinstance(as_of, str) else F.lit(as_of)).cast("timestamp")
    return pairs.select(
        F.col("product_id").alias("PRODUCT_ID"),
        F.col("recommended_product_id").alias("PRODUCT_ID_TO"),
        F.lit(ASSOC_TYPE).alias("PRODUCT_ASSOC_TYPE_ID"),
        stamp.alias("FROM_DATE"), stamp.alias("LAST_UPDATED_STAMP"),
        stamp.alias("LAST_UPDATED_TX_STAMP"), stamp.alias("CREATED_STAMP"),
        stamp.alias("CREATED_TX_STAMP"),
        F.lit(ASSOC_REASON).alias("REASON"))


def changed_pairs(before: DataFrame, now: DataFrame) -> DataFrame:
    """``product_id, recommended_product_id, action``: pairs to ``add`` and to ``expire``; common ones are left out."""
    tagged = before.withColumn("_new", F.lit(0)).unionByName(now.withColumn("_new", F.lit(1)))
    found = tagged.groupBy("product_id", "recommended_product_id").agg(F.min("_new").alias("a"), F.max("_new").alias("b"))
    return found.where("a = b").select("product_id", "recommended_product_id",
                                       F.when(F.col("a") == 1, "add").otherwise("expire").alias("action"))


def sync_product_assoc(table: DataFrame, pairs: DataFrame, as_of) -> DataFrame:
    """The association table after a run: new pairs open at ``as_of``, those no longer found end then.

    A row is valid from FROM_DATE until THRU_DATE, null while it is open.  Ended
    rows stay, and so does everything when a run is repeated.
    """
    stamp = (as_of if not isinstance(as_of, str) else F.lit(as_of)).cast("timestamp")
    is_open = F.col("THRU_DATE").isNull() & (F.col("PRODUCT_ASSOC_TYPE_ID") == ASSOC_TYPE)
    known = table.where(is_open).select(F.col("PRODUCT_ID").alias("product_id"),
                                        F.col("PRODUCT_ID_TO").alias("recommended_product_id")).distinct()
    changes = changed_pairs(known, pairs)
    ended = changes.where("action = 'expire'").select(F.col("product_id").alias("PRODUCT_ID"),
                                                      F.col("recommended_product_id").alias("PRODUCT_ID_TO"), F.lit(True).alias("_ended"))
    ends = is_open & F.col("_ended").isNotNull()
    kept = (table.join(ended, ["PRODUCT_ID", "PRODUCT_ID_TO"], "left")
            .withColumns({"LAST_UPDATED_STAMP": F.when(ends, stamp).otherwise(F.col("LAST_UPDATED_STAMP")),
                          "LAST_UPDATED_TX_STAMP": F.when(ends, stamp).otherwise(F.col("LAST_UPDATED_TX_STAMP")),
                          "THRU_DATE": F.when(ends, stamp).otherwise(F.col("THRU_DATE"))}).select(table.columns))
    added = product_assoc_rows(changes.where("action = 'add'"), stamp).withColumn("THRU_DATE", F.lit(None).cast("timestamp"))
    return kept.unionByName(added.select(table.columns))


def product_assoc_export(pairs: DataFrame, as_of) -> DataFrame:
    """The association CSV layout: ids, type and the run date as text."""
    stamp = (as_of if not isinstance(as_of, str) else F.lit(as_of)).cast("timestamp")
    return pairs.select(
        F.col("product_id").alias("product-id"),
        F.col("recommended_product_id").alias("product-id-to"),
        F.lit(ASSOC_TYPE).alias("product-assoc-type-id"),
        export_date(stamp).alias("start-date"))


def complete_baskets(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each basket, the consequents of all rules whose antecedent lies in
    it, less the items already there.

    An antecedent is looked up by its rarest item only, so a popular product
    does not meet every antecedent that contains it; the other items are then
    tested against the basket.  The planner sizes these joins from the rows
    it measures at run time.
    """
    basket_items = baskets.select("order_id", F.explode("items").alias("item"))
    held = basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    rarest = (rules.select("antecedent").distinct().withColumn("item", F.explode("antecedent"))
              .join(held, "item").groupBy("antecedent")
              .agg(F.min(F.struct("baskets", "item")).alias("least")).select("antecedent", "least.item"))
    applied = (basket_items.join(rarest, "item").join(baskets.select("order_id", "items"), "order_id")
               .where(F.size(F.array_except("antecedent", "items")) == 0).select("order_id", "antecedent"))
    fired = (applied.join(rules.select("antecedent", "consequent"), "antecedent")
             .groupBy("order_id").agg(F.collect_set("consequent").alias("suggested")))
    out = baskets.join(fired, "order_id", "left")
    suggested = F.coalesce(F.col("suggested"), F.array().cast("array<string>"))
    return out.select("order_id", "items",
                      F.array_sort(F.array_except(suggested, F.col("items"))).alias("prediction"))
