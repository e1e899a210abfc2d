"""Purchase-history operators.

Most history features come from one pre-aggregate: purchase lines summed per
(customer, item), optionally per month too.  Map-side partial aggregation
shrinks the raw lines before the shuffle, and the hot item that holds a large
share of all lines (pump fuel) collapses to one row per buyer, so no later
shuffle sees it as a skewed key.  Item, category, brand and customer rollups
then merge those partial states; the feature plan checkpoints the summary so
the raw lines are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.aggregates import (
    merge_state,
    partial_state,
    strict_avg,
    strict_count_if,
    strict_mean_from_state,
)
from offerlens.functions.dates import parse_ymd

# Columns whose strict means the history features need, and their short names.
MEASURES = {"selling_price": "price", "coupon_discount": "disc",
            "quantity": "quant", "other_discount": "odisc"}


def discount_flag(coupon_discount: str = "coupon_discount"):
    """1 if the line carried a coupon discount (value below zero), 0 if not, NULL if unknown."""
    return (F.col(coupon_discount) < 0).cast("int")


def discounted_lines(transactions: DataFrame) -> DataFrame:
    """Every purchase line, unchanged, with its ``coupon_used`` flag."""
    return transactions.withColumn("coupon_used", discount_flag())


def customer_item_summary(transactions: DataFrame, by_month: bool = False) -> DataFrame:
    """Lines per (customer, item) with the partial states of every history measure.

    With ``by_month`` the grain is (customer, item, calendar month of the
    line), so one summary also serves the monthly features; lines whose date
    is not a real day have a NULL month.  This summary has nearly as many rows as there are
    lines, so the lines themselves are shuffled, as they are narrower than partial states.  They are
    dealt by customer: later sums per customer then shrink within each task.
    """
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for column, short in MEASURES.items():
        aggs += partial_state(column, short)
    aggs.append(F.count_if(F.col("coupon_discount") < 0).alias("disc_lines"))
    keys = ["customer_id", "item_id"]
    if by_month:
        transactions = transactions.select(
            *keys, F.month(parse_ymd("date")).alias("month"), *MEASURES).repartition("customer_id")
        keys.append("month")
    return transactions.groupBy(*keys).agg(*aggs)


def line_states(transactions: DataFrame) -> DataFrame:
    """Every purchase line as a summary row of its own, for rollups that one aggregation settles.

    The columns are those of :func:`customer_item_summary`.  Where a (customer, item) pair has few
    lines, summing up the pairs first holds as many groups in memory and saves little.
    """
    states = [c for column, short in MEASURES.items()
              for c in (F.col(column).alias(f"{short}_sum"), F.col(column).isNotNull().cast("long").alias(f"{short}_nn"))]
    return transactions.select("customer_id", "item_id", F.lit(1).cast("long").alias("n_lines"), *states,
                               F.coalesce(discount_flag(), F.lit(0)).cast("long").alias("disc_lines"))


def merge_months(summary: DataFrame) -> DataFrame:
    """A (customer, item, month) summary merged to the (customer, item) grain."""
    states = [c for c in summary.columns if c not in ("customer_id", "item_id", "month")]
    return summary.groupBy("customer_id", "item_id").agg(*[F.sum(c).alias(c) for c in states])


def month_discounts_from_summary(summary: DataFrame) -> DataFrame:
    """customer_month_discounts computed from a (customer, item, month) summary."""
    per_month = summary.groupBy("customer_id", "month").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("disc_nn").alias("disc_nn"),
        F.sum("disc_lines").alias("disc_lines"))
    return per_month.select(
        "customer_id", "month", "n_lines",
        F.when(F.col("disc_nn") == F.col("n_lines"), F.col("disc_lines")).alias("disc_lines"))


def item_stats(summary: DataFrame) -> DataFrame:
    """Mean line price and coupon discount of every sold item over all customers (strict)."""
    merged = summary.groupBy("item_id").agg(
        F.sum("n_lines").alias("n_lines"), *merge_state("price"), *merge_state("disc"))
    return merged.select(
        "item_id", "n_lines",
        strict_mean_from_state("price", "n_lines").alias("item_price"),
        strict_mean_from_state("disc", "n_lines").alias("item_disc"))


def with_item_attributes(summary: DataFrame, items: DataFrame, *attrs: str) -> DataFrame:
    """Attach item attributes to summary rows; items absent from the item table get NULLs."""
    return summary.join(items.select("item_id", *attrs), "item_id", "left")


def customer_brand_summary(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Partial states per (customer, brand); a NULL brand is one group of its own."""
    keyed = with_item_attributes(summary, items, "brand")
    return keyed.groupBy("customer_id", "brand").agg(
        F.sum("n_lines").alias("n_lines"),
        *[c for short in MEASURES.values() for c in merge_state(short)],
        F.sum("disc_lines").alias("disc_lines"))


def customer_brand_discount(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and strict mean coupon discount per customer and brand."""
    return customer_brand_summary(summary, items).select(
        "customer_id", "brand", "n_lines",
        strict_mean_from_state("disc", "n_lines").alias("brand_disc"))


def customer_history(summary: DataFrame, items: DataFrame, discount_count: bool = False) -> DataFrame:
    """Whole-history means per customer, distinct brands and mean per-brand discount.

    ``past_discperbrand`` is the unweighted mean over the customer's brands of
    the brand's strict mean discount, so one NULL brand mean makes it NULL.
    With ``discount_count`` the same rollup also yields ``disc_count_custom``
    (see :func:`customer_discount_count`), so the summary is read once for both.
    """
    brands = customer_brand_summary(summary, items).withColumn(
        "brand_disc", strict_mean_from_state("disc", "n_lines"))
    per_customer = brands.groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"),
        *[c for short in MEASURES.values() for c in merge_state(short)],
        F.count(F.lit(1)).alias("past_brand"),
        strict_avg("brand_disc").alias("past_discperbrand"),
        F.sum("disc_lines").alias("disc_lines"))
    extra = ([F.when(F.col("disc_nn") == F.col("n_lines"), F.col("disc_lines")).alias("disc_count_custom")]
             if discount_count else [])
    return per_customer.select(
        "customer_id",
        strict_mean_from_state("price", "n_lines").alias("past_price"),
        strict_mean_from_state("disc", "n_lines").alias("past_disc"),
        strict_mean_from_state("quant", "n_lines").alias("past_quant"),
        strict_mean_from_state("odisc", "n_lines").alias("past_odisc"),
        F.col("past_brand").cast("long").alias("past_brand"),
        "past_discperbrand", *extra)


def customer_discount_count(summary: DataFrame) -> DataFrame:
    """Coupon-discounted lines per customer; NULL if any of its lines lacks a discount value."""
    per_customer = summary.groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("disc_nn").alias("disc_nn"),
        F.sum("disc_lines").alias("disc_lines"))
    return per_customer.select(
        "customer_id",
        F.when(F.col("disc_nn") == F.col("n_lines"), F.col("disc_lines")).alias("disc_count_custom"))


def customer_month_discounts(transactions: DataFrame) -> DataFrame:
    """Lines and coupon-discounted lines per customer and calendar month, years merged.

    Lines whose date is not a real day fall in the customer's NULL-month group.
    """
    month = F.month(parse_ymd("date"))
    return (transactions.withColumn("month", month)
            .groupBy("customer_id", "month")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 strict_count_if(F.col("coupon_discount") < 0, "coupon_discount").alias("disc_lines")))


def item_attribute_variants(summary: DataFrame, items: DataFrame) -> DataFrame:
    """The attributes each sold item carries after the item lookup (one row per sold item)."""
    sold = summary.select("item_id").distinct()
    return with_item_attributes(sold, items, "brand", "brand_type", "category")


def item_table(summary: DataFrame, items: DataFrame) -> DataFrame:
    """One row per sold item with every item-level value the features use.

    Columns: item_id, n_lines, item_price and item_disc (strict means over the
    item's lines), brand, brand_type and category from the item table (NULL
    for unknown items), cat_price and cat_disc (strict means over all lines of
    the item's category; NULL categories form one group, text compared
    exactly) and brand_price and brand_disc (the same per brand).  The summary
    is reduced to one row per item first; the category and brand means come
    from that small table and join back NULL-safely.
    """
    per_item = summary.groupBy("item_id").agg(
        F.sum("n_lines").alias("n_lines"), *merge_state("price"), *merge_state("disc"))
    keyed = with_item_attributes(per_item, items, "brand", "brand_type", "category")

    def means(attr: str, prefix: str) -> DataFrame:
        per_value = keyed.groupBy(attr).agg(
            F.sum("n_lines").alias("n_lines"), *merge_state("price"), *merge_state("disc"))
        return per_value.select(
            F.col(attr).alias(f"_{prefix}_key"),
            strict_mean_from_state("price", "n_lines").alias(f"{prefix}_price"),
            strict_mean_from_state("disc", "n_lines").alias(f"{prefix}_disc"))

    cat, brand = means("category", "cat"), means("brand", "brand")
    return (keyed
            .join(cat, F.col("category").eqNullSafe(F.col("_cat_key")), "left")
            .join(brand, F.col("brand").eqNullSafe(F.col("_brand_key")), "left")
            .select("item_id", "n_lines",
                    strict_mean_from_state("price", "n_lines").alias("item_price"),
                    strict_mean_from_state("disc", "n_lines").alias("item_disc"),
                    "brand", "brand_type", "category", "cat_price", "cat_disc", "brand_price", "brand_disc"))


def category_stats(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Per sold item, the strict mean price and discount over all lines of its category."""
    return item_table(summary, items).select("item_id", "category", "cat_price", "cat_disc")


def brand_stats(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Per sold item, the strict mean price and discount over all lines of its brand."""
    return item_table(summary, items).select("item_id", "brand", "brand_price", "brand_disc")


def customer_item_sets(summary: DataFrame) -> DataFrame:
    """The sorted distinct items each customer ever bought."""
    return (summary.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list("item_id")).alias("item_transacted"))
            .withColumn("n_items", F.size("item_transacted").cast("long")))


__all__ = [
    "brand_stats", "category_stats", "customer_brand_discount", "customer_discount_count",
    "customer_history", "customer_item_sets", "customer_item_summary", "customer_month_discounts",
    "discount_flag", "discounted_lines", "item_attribute_variants", "item_stats", "item_table",
    "line_states", "merge_months", "month_discounts_from_summary",
]
