"""Basket operators: coupon item sets, purchased item sets and their overlap.

The overlap between a coupon's items and a customer's purchases is computed
per distinct (coupon, customer) pair: the pair joins the coupon's item list on
coupon and the customer's on customer, and only the common items become rows.
A row per offered item would be shuffled and sorted many times over, as few of
them were bought.  A popular coupon is a join key that adaptive execution can
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def empty_ids():
    """An empty array of item ids."""
    return F.array().cast("array<bigint>")


def coupon_item_pairs(coupon_items: DataFrame) -> DataFrame:
    """Distinct (coupon, item) mapping rows."""
    return coupon_items.select("coupon_id", "item_id").distinct()


def coupon_item_sets(coupon_items: DataFrame) -> DataFrame:
    """The sorted distinct items of each coupon and their number."""
    return (coupon_item_pairs(coupon_items).groupBy("coupon_id")
            .agg(F.sort_array(F.collect_list("item_id")).alias("item_list"))
            .withColumn("n_items", F.size("item_list").cast("long")))


def coupon_item_count(offers: DataFrame, coupon_items: DataFrame) -> DataFrame:
    """Distinct items of each offer's coupon; 0 when the coupon has no mapping rows."""
    counts = coupon_item_pairs(coupon_items).groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("count_item"))
    return (offers.select("id", "coupon_id").join(counts, "coupon_id", "left")
            .select("id", F.coalesce("count_item", F.lit(0)).cast("long").alias("count_item")))


def offer_coupon_item_rows(offers: DataFrame, coupon_items: DataFrame) -> DataFrame:
    """One row per offer and mapping row of its coupon, repeats kept; unmapped coupons give none."""
    return (offers.select("id", "coupon_id", "customer_id")
            .join(coupon_items.select("coupon_id", "item_id"), "coupon_id")
            .select("id", "coupon_id", "customer_id", "item_id"))


def offer_pairs(offers: DataFrame) -> DataFrame:
    """Distinct (coupon, customer) pairs among the offers."""
    return offers.select("coupon_id", "customer_id").distinct()


def common_item_rows(pairs: DataFrame, coupon_items: DataFrame, bought: DataFrame) -> DataFrame:
    """(coupon, customer, item) for each coupon item the customer has bought.

    ``bought`` holds (customer_id, item_id) purchase pairs; repeats change nothing.  A pair's rows
    come in order of the items, so sums over them don't depend on how the tables are dealt out.
    """
    offered = coupon_items.groupBy("coupon_id").agg(F.sort_array(F.collect_set("item_id")).alias("_offered"))
    baskets = bought.groupBy("customer_id").agg(F.collect_set("item_id").alias("_bought"))
    return (pairs.join(offered, "coupon_id").join(baskets, "customer_id")
            .select("coupon_id", "customer_id", F.explode(F.array_intersect("_offered", "_bought")).alias("item_id")))


def offer_item_sets(offers: DataFrame, coupon_sets: DataFrame, customer_sets: DataFrame) -> DataFrame:
    """Each offer with its coupon's item set and its customer's purchased set (empty, not NULL)."""
    return (offers.select("id", "coupon_id", "customer_id")
            .join(coupon_sets.select("coupon_id", "item_list"), "coupon_id", "left")
            .join(customer_sets.select("customer_id", "item_transacted"), "customer_id", "left")
            .select("id", "coupon_id", "customer_id",
                    F.coalesce("item_list", empty_ids()).alias("item_list"),
                    F.coalesce("item_transacted", empty_ids()).alias("item_transacted")))


def offer_common_items(offers: DataFrame, common_rows: DataFrame) -> DataFrame:
    """Each offer's sorted common items (empty when none) and their number."""
    sets = (common_rows.groupBy("coupon_id", "customer_id")
            .agg(F.sort_array(F.collect_list("item_id")).alias("common_item")))
    return (offers.select("id", "coupon_id", "customer_id")
            .join(sets, ["coupon_id", "customer_id"], "left")
            .select("id", F.coalesce("common_item", empty_ids()).alias("common_item"))
            .withColumn("n_common", F.size("common_item").cast("long")))


def offer_common_item_rows(offers: DataFrame, common_rows: DataFrame) -> DataFrame:
    """One row per offer and common item."""
    return (offers.select("id", "coupon_id", "customer_id")
            .join(common_rows, ["coupon_id", "customer_id"])
            .select("id", "item_id"))


def common_item_counts(offers: DataFrame, common_rows: DataFrame) -> DataFrame:
    """Number of common items per offer, 0 when none."""
    counts = common_rows.groupBy("coupon_id", "customer_id").agg(F.count(F.lit(1)).alias("n_common"))
    return (offers.join(counts, ["coupon_id", "customer_id"], "left")
            .withColumn("n_common", F.coalesce("n_common", F.lit(0)).cast("long")))


def category_key(category: str = "category"):
    """Category text folded for matching: blanks trimmed and lower-cased; empty text or NULL is no category."""
    folded = F.lower(F.trim(F.col(category)))
    return F.when(folded != "", folded)


def customer_coupon_affinity(offers: DataFrame, coupon_items: DataFrame, summary: DataFrame,
                             items: DataFrame) -> DataFrame:
    """Per offer, the share of the customer's purchase lines in the coupon's item categories.

    A basket-overlap signal at category rather than item grain: a customer who
    never bought a coupon item may still buy a lot in its departments.
    Categories match after :func:`category_key` folding; lines of items with
    no category (or absent from the item table) count in the customer's total
    but never match.  ``summary`` holds (customer_id, item_id, n_lines).

    The purchase lines are read and aggregated once: per (customer, category),
    then per customer into its total and a category -> lines map, whose size
    is bounded by the number of categories.  Each coupon's categories become an
    array of the same bound, so every offer is scored with two joins (the
    coupon side is small enough to broadcast) and no pair or line expansion.
    Output: id, is_train, campaign_id, coupon_id, customer_id,
    n_coupon_categories, n_shared_categories, n_lines, n_category_lines, affinity
    (NULL when the customer has no purchase lines).
    """
    keys = items.select("item_id", category_key().alias("cat_key"))
    per_category = (summary.select("customer_id", "item_id", "n_lines")
                    .join(keys, "item_id", "left")
                    .groupBy("customer_id", "cat_key").agg(F.sum("n_lines").alias("n")))
    profiles = per_category.groupBy("customer_id").agg(
        F.sum("n").alias("n_lines"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("cat_key").isNotNull(), F.struct("cat_key", "n")))).alias("by_category"))
    coupon_categories = (coupon_item_pairs(coupon_items).join(keys, "item_id")
                         .filter(F.col("cat_key").isNotNull())
                         .groupBy("coupon_id")
                         .agg(F.array_distinct(F.collect_list("cat_key")).alias("categories")))
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    hits = F.filter(F.transform(categories, lambda c: F.try_element_at("by_category", c)),
                    lambda v: v.isNotNull())
    zero = F.lit(0).cast("long")
    n_lines = F.coalesce("n_lines", zero)
    n_category_lines = F.aggregate(hits, zero, lambda acc, v: acc + v)
    return (offers.select("id", "is_train", "campaign_id", "coupon_id", "customer_id")
            .join(coupon_categories, "coupon_id", "left")
            .join(profiles, "customer_id", "left")
            .select("id", "is_train", "campaign_id", "coupon_id", "customer_id",
                    F.size(categories).cast("long").alias("n_coupon_categories"),
                    F.size(hits).cast("long").alias("n_shared_categories"),
                    n_lines.alias("n_lines"), n_category_lines.alias("n_category_lines"),
                    F.when(n_lines > 0, n_category_lines / n_lines).alias("affinity")))
