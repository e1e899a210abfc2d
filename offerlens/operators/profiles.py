"""Per-coupon, per-offer and per-customer profiles built from the purchase summaries.

Features that depend only on the coupon are computed once per coupon from the
mapping table and joined to offers afterwards, instead of expanding every
offer into its coupon's items.  Per-customer means over all offered items are
built the same way: per-coupon sums and counts, joined to offers, summed per
customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.aggregates import strict_avg, strict_mean_from_state
from offerlens.operators.baskets import coupon_item_pairs

ATTRIBUTE_VALUES = ["cat_price", "cat_disc", "brand_price", "brand_disc"]
ITEM_VALUES = ["item_price", "item_disc", *ATTRIBUTE_VALUES]


def coupon_summary(coupon_items: DataFrame, items: DataFrame) -> DataFrame:
    """One aggregation per coupon over its mapping rows, feeding every coupon feature.

    Mapping rows are first reduced to distinct (coupon, item) pairs with their
    repeat count ``m``.  Means over mapping rows weigh each pair by ``m`` (a
    repeated row counts each time); counts of distinct items count pairs.
    ``items`` is an item-level table (:func:`purchases.item_table`); only the
    value columns it has are summed.  Output per coupon: ``n_items``,
    ``n_rows`` and, for each value ``v``, ``v_sum`` and ``v_nn`` (mapping rows
    with a value), plus brand-type counts when ``brand_type`` is present.
    """
    pairs = coupon_items.groupBy("coupon_id", "item_id").agg(F.count(F.lit(1)).alias("m"))
    values = [v for v in ITEM_VALUES if v in items.columns]
    extra = ["brand_type"] if "brand_type" in items.columns else []
    rows = pairs.join(items.select("item_id", *values, *extra), "item_id", "left")
    aggs = [F.count(F.lit(1)).alias("n_items"), F.sum("m").alias("n_rows")]
    for v in values:
        aggs += [F.sum(F.col("m") * F.col(v)).alias(f"{v}_sum"),
                 F.sum(F.when(F.col(v).isNotNull(), F.col("m"))).alias(f"{v}_nn")]
    if extra:
        aggs += [F.count("brand_type").alias("brand_type_nn"),
                 F.count_if(F.col("brand_type") == "Local").alias("local"),
                 F.count_if(F.col("brand_type") == "Established").alias("estab")]
    return rows.groupBy("coupon_id").agg(*aggs)


def _coupon_mean(v: str):
    return F.when(F.coalesce(F.col(f"{v}_nn"), F.lit(0)) == F.col("n_rows"), F.col(f"{v}_sum") / F.col("n_rows"))


def coupon_price_profile(coupon_items: DataFrame, items: DataFrame) -> DataFrame:
    """Strict mean of the items' all-customer price and discount over each coupon's mapping rows."""
    return coupon_summary(coupon_items, items.select("item_id", "item_price", "item_disc")).select(
        "coupon_id", _coupon_mean("item_price").alias("avg_price"), _coupon_mean("item_disc").alias("avg_disc"))


def common_item_pair_profile(common_rows: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Per (coupon, customer): strict means of item price and discount over common items."""
    rows = common_rows.join(item_stats.select("item_id", "item_price", "item_disc"), "item_id", "left")
    return rows.groupBy("coupon_id", "customer_id").agg(
        strict_avg("item_price").alias("avg_price_common"),
        strict_avg("item_disc").alias("avg_disc_common"))


def common_item_profile(offers: DataFrame, common_rows: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Each offer's all-customer mean price and discount of its common items; NULL without overlap."""
    return (offers.select("id", "coupon_id", "customer_id")
            .join(common_item_pair_profile(common_rows, item_stats), ["coupon_id", "customer_id"], "left")
            .select("id", "avg_price_common", "avg_disc_common"))


def own_common_item_profile(offers: DataFrame, coupon_items: DataFrame, summary: DataFrame) -> DataFrame:
    """Each offer's customer's own lines of the coupon's items: count, strict mean price and discount."""
    pairs = offers.select("coupon_id", "customer_id").distinct()
    rows = (pairs.join(coupon_item_pairs(coupon_items), "coupon_id")
            .join(summary.select("customer_id", "item_id", "n_lines",
                                 "price_sum", "price_nn", "disc_sum", "disc_nn"),
                  ["customer_id", "item_id"]))
    per_pair = rows.groupBy("coupon_id", "customer_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("price_sum").alias("price_sum"), F.sum("price_nn").alias("price_nn"),
        F.sum("disc_sum").alias("disc_sum"), F.sum("disc_nn").alias("disc_nn"))
    return (offers.select("id", "coupon_id", "customer_id")
            .join(per_pair, ["coupon_id", "customer_id"], "left")
            .select("id",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("own_lines"),
                    strict_mean_from_state("price", "n_lines").alias("own_price_common"),
                    strict_mean_from_state("disc", "n_lines").alias("own_disc_common")))


def coupon_attribute_profile(coupon_items: DataFrame, items: DataFrame) -> DataFrame:
    """Per coupon, strict means of category and brand price and discount over its mapping rows."""
    return coupon_summary(coupon_items, items.select("item_id", *ATTRIBUTE_VALUES)).select(
        "coupon_id", *[_coupon_mean(v).alias(f"{v}_coupon") for v in ATTRIBUTE_VALUES])


def customer_offer_profile(offers: DataFrame, coupons: DataFrame,
                           customer_col: str = "customer_id", coupon_col: str = "coupon_id") -> DataFrame:
    """Per customer, strict means over every (offer, mapping row) pair of the customer's offers.

    ``coupons`` is a :func:`coupon_summary`; each offer contributes its
    coupon's sums, so the offer-by-item expansion is never built.  Customers
    whose offers have no mapped items get NULLs.  ``customer_col`` and
    ``coupon_col`` name the offer columns used as grouping key and as coupon id.
    """
    per_offer = (offers.select(F.col(customer_col).alias("_customer"), F.col(coupon_col).alias("coupon_id"))
                 .join(coupons, "coupon_id"))
    aggs = [F.sum("n_rows").alias("n_rows")]
    for v in ATTRIBUTE_VALUES:
        aggs += [F.sum(f"{v}_sum").alias(f"{v}_sum"), F.sum(f"{v}_nn").alias(f"{v}_nn")]
    per_customer = per_offer.groupBy("_customer").agg(*aggs)
    customers = offers.select(F.col(customer_col).alias("_customer")).distinct()
    return customers.join(per_customer, "_customer", "left").select(
        F.col("_customer").alias(customer_col),
        *[_coupon_mean(v).alias(f"{v}_custom") for v in ATTRIBUTE_VALUES])


def brand_type_counts(coupon_items: DataFrame, items: DataFrame) -> DataFrame:
    """Per coupon, distinct items of 'Local' and of 'Established' brands.

    Both counts are NULL if any distinct mapped item was never sold or has no brand type.
    """
    summary = coupon_summary(coupon_items, items.select("item_id", "brand_type"))
    complete = F.col("brand_type_nn") == F.col("n_items")
    return summary.select("coupon_id", F.when(complete, F.col("local")).alias("local_type_count"),
                          F.when(complete, F.col("estab")).alias("estab_type_count"))


def coupon_features(coupons: DataFrame) -> DataFrame:
    """All coupon-grain features of the offer table from one :func:`coupon_summary`."""
    complete = F.col("brand_type_nn") == F.col("n_items")
    return coupons.select(
        "coupon_id",
        _coupon_mean("item_price").alias("avg_price"), _coupon_mean("item_disc").alias("avg_disc"),
        *[_coupon_mean(v).alias(f"{v}_coupon") for v in ATTRIBUTE_VALUES],
        F.when(complete, F.col("local")).alias("local_type_count"),
        F.when(complete, F.col("estab")).alias("estab_type_count"),
        F.col("n_items").alias("count_item"))


def monthly_discount_count(offers: DataFrame, typed_campaigns: DataFrame, month_discounts: DataFrame,
                           customer_col: str = "customer_id") -> DataFrame:
    """Each offer's customer's discounted lines in the month its campaign ends, any year.

    A NULL end month matches only the customer's NULL-month group.
    """
    ends = typed_campaigns.select("campaign_id", "end_month")
    keyed = offers.select("id", F.col(customer_col).alias("_customer"), "campaign_id").join(
        ends, "campaign_id", "left")
    md = month_discounts.select(F.col("customer_id").alias("_mcustomer"), F.col("month").alias("_month"),
                                "disc_lines")
    cond = (F.col("_customer") == F.col("_mcustomer")) & F.col("end_month").eqNullSafe(F.col("_month"))
    return (keyed.join(md, cond, "left")
            .select("id", F.col("_customer").alias("customer_id"), "end_month",
                    F.col("disc_lines").alias("disc_count_month")))


def pre_campaign_history(offers: DataFrame, typed_campaigns: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Per offer, the customer's history strictly before the campaign's start day.

    Lines are summed per (customer, day) and accumulated in day order per
    customer; each (customer, campaign start) point then takes the running
    state of the last day before it from the same ordered window.  A customer's
    window holds one row per purchase day plus one per campaign, so its size is
    bounded by the calendar, not by the number of lines.
    """
    daily = (typed_lines.filter(F.col("date").isNotNull())
             .groupBy("customer_id", "date")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("selling_price").alias("price_sum"), F.count("selling_price").alias("price_nn"),
                  F.sum("coupon_discount").alias("disc_sum"), F.count("coupon_discount").alias("disc_nn"),
                  F.sum("quantity").alias("quant_sum"), F.count("quantity").alias("quant_nn"),
                  F.sum("other_discount").alias("odisc_sum"), F.count("other_discount").alias("odisc_nn"),
                  F.count_if(F.col("coupon_discount") < 0).alias("dl")))
    states = ["n", "price_sum", "price_nn", "disc_sum", "disc_nn", "quant_sum", "quant_nn",
              "odisc_sum", "odisc_nn", "dl"]
    starts = (offers.select("customer_id", "campaign_id").distinct()
              .join(typed_campaigns.select("campaign_id", "start_date"), "campaign_id")
              .filter(F.col("start_date").isNotNull()))
    points = starts.select("customer_id", F.col("start_date").alias("date"), "campaign_id",
                           F.lit(0).alias("_kind"), *[F.lit(None).cast("double").alias(s) for s in states])
    days = daily.select("customer_id", "date", F.lit(None).cast("long").alias("campaign_id"),
                        F.lit(1).alias("_kind"), *[F.col(s).cast("double").alias(s) for s in states])
    w = (Window.partitionBy("customer_id").orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = points.unionByName(days).select(
        "customer_id", "campaign_id", "_kind", *[F.sum(s).over(w).alias(s) for s in states])
    at_start = running.filter(F.col("_kind") == 0).drop("_kind")
    joined = offers.select("id", "customer_id", "campaign_id").join(
        at_start, ["customer_id", "campaign_id"], "left")
    n = F.coalesce(F.col("n"), F.lit(0.0))

    def mean(prefix: str):
        return F.when((F.col(f"{prefix}_nn") == n) & (n > 0), F.col(f"{prefix}_sum") / n)

    return joined.select(
        "id", n.cast("long").alias("n_lines"),
        mean("price").alias("past_price"), mean("disc").alias("past_disc"),
        mean("quant").alias("past_quant"), mean("odisc").alias("past_odisc"),
        F.when(n == 0, F.lit(0)).when(F.col("disc_nn") == n, F.col("dl"))
        .cast("long").alias("disc_lines"))


def campaign_window_purchases(offers: DataFrame, typed_campaigns: DataFrame, coupon_items: DataFrame,
                              typed_lines: DataFrame) -> DataFrame:
    """Per offer, the customer's lines of the coupon's items dated within the campaign."""
    windows = (offers.select("campaign_id", "coupon_id", "customer_id").distinct()
               .join(typed_campaigns.select("campaign_id", "start_date", "end_date"), "campaign_id")
               .join(coupon_item_pairs(coupon_items), "coupon_id"))
    daily = (typed_lines.filter(F.col("date").isNotNull())
             .groupBy("customer_id", "item_id", "date")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("coupon_discount") < 0).alias("dl"),
                  F.sum("quantity").alias("q")))
    hits = windows.join(daily, ["customer_id", "item_id"]).filter(
        (F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date")))
    per_key = hits.groupBy("campaign_id", "coupon_id", "customer_id").agg(
        F.sum("n").alias("n_lines"), F.sum("dl").alias("disc_lines"), F.sum("q").alias("quantity"))
    return (offers.select("id", "campaign_id", "coupon_id", "customer_id")
            .join(per_key, ["campaign_id", "coupon_id", "customer_id"], "left")
            .select("id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                            for c in ["n_lines", "disc_lines", "quantity"]]))
