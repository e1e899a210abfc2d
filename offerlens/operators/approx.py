"""Approximate reach and quantile operators.

Distinct buyer counts use DataSketches HLL sketches, which are all but exact for
small groups.  They can be merged where counts must be combined across groups (a
coupon's buyers are the union of its items' buyers), so the per-customer expansion
of an exact count is never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.baskets import coupon_item_pairs

# log2 of the HLL sketch size: 2^14 buckets give a relative standard error near 0.8%.
SKETCH_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct_customers() -> Column:
    sketch = F.hll_sketch_agg("customer_id", SKETCH_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_item_reach(transactions: DataFrame) -> DataFrame:
    """Exact lines and approximate distinct buyers per item."""
    return transactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _distinct_customers().alias("n_customers"))


def approx_category_price_quantiles(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Exact lines and approximate 50th, 90th and 99th percentile of line amount per category."""
    keyed = transactions.select("item_id", "selling_price").join(
        items.select("item_id", "category"), "item_id", "left")
    qs = F.percentile_approx("selling_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (keyed.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_lines"), qs.alias("q"))
            .select("category", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_coupon_reach(coupon_items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct mapped items and approximate distinct buyers of any of them, per coupon.

    Buyers are sketched once per item; each coupon unions its items' sketches.
    """
    per_item = transactions.groupBy("item_id").agg(
        F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"))
    pairs = coupon_item_pairs(coupon_items)
    per_coupon = (pairs.join(per_item, "item_id", "left")
                  .groupBy("coupon_id")
                  .agg(F.count(F.lit(1)).alias("n_items"),
                       F.hll_union_agg("sketch", True).alias("sketch")))
    return per_coupon.select(
        "coupon_id", "n_items",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("n_buyers"))


def approx_daily_active_customers(typed_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Exact lines and approximate distinct buyers per day of a real date and category."""
    keyed = (typed_lines.filter(F.col("date").isNotNull()).select("date", "item_id", "customer_id")
             .join(items.select("item_id", "category"), "item_id", "left"))
    return keyed.groupBy(F.col("date").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _distinct_customers().alias("n_customers"))
