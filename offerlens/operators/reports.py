"""Reporting operators over offers, redemptions and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.aggregates import strict_sum
from offerlens.operators.baskets import coupon_item_pairs


def _redeemed():
    return F.count_if(F.col("redemption_status") == 1)


def campaign_redemption_rates(train: DataFrame, typed_campaigns: DataFrame) -> DataFrame:
    """Train offers, redemptions and rate per campaign, with its type and typed dates."""
    per_campaign = train.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_offers"), _redeemed().alias("n_redeemed"))
    return (per_campaign
            .join(typed_campaigns.select("campaign_id", "campaign_type", "start_date", "end_date"),
                  "campaign_id", "left")
            .select("campaign_id", "campaign_type", "start_date", "end_date", "n_offers", "n_redeemed",
                    (F.col("n_redeemed") / F.col("n_offers")).alias("rate")))


def daily_category_sales(typed_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, distinct buyers, sales and strict coupon-discount sum per day and category.

    Lines are first reduced per (day, item, customer), so the item lookup and
    the final grouping see one row per buyer and item per day.
    """
    reduced = (typed_lines.filter(F.col("date").isNotNull())
               .groupBy("date", "item_id", "customer_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("selling_price").alias("sales"),
                    F.sum("coupon_discount").alias("disc"), F.count("coupon_discount").alias("disc_nn")))
    keyed = reduced.join(items.select("item_id", "category"), "item_id", "left")
    return (keyed.groupBy(F.col("date").alias("day"), "category")
            .agg(F.sum("n").alias("n_lines"), F.count_distinct("customer_id").alias("n_customers"),
                 F.sum("sales").alias("sales"),
                 F.when(F.sum("disc_nn") == F.sum("n"), F.sum("disc")).alias("coupon_discount")))


def customer_redemption_history(offers: DataFrame) -> DataFrame:
    """Per customer: train and test offers, distinct campaigns and coupons, redemptions and rate."""
    per_customer = offers.groupBy("customer_id").agg(
        F.count_if(F.col("is_train")).alias("n_train"),
        F.count_if(~F.col("is_train")).alias("n_test"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.count_distinct("coupon_id").alias("n_coupons"),
        _redeemed().alias("n_redeemed"))
    return per_customer.withColumn(
        "rate", F.when(F.col("n_train") > 0, F.col("n_redeemed") / F.col("n_train")))


def redemption_by_common_items(counted_train: DataFrame, cap: int = 10) -> DataFrame:
    """Redemption rate of train offers by number of already-bought coupon items (``cap`` or more pooled)."""
    bucket = F.least(F.col("n_common"), F.lit(cap)).cast("int").alias("bucket")
    return (counted_train.groupBy(bucket)
            .agg(F.count(F.lit(1)).alias("n_offers"), _redeemed().alias("n_redeemed"))
            .withColumn("rate", F.col("n_redeemed") / F.col("n_offers")))


def redemption_by_segment(train: DataFrame, demographics: DataFrame) -> DataFrame:
    """Redemption rate of train offers by age range and income bracket (NULL is a segment)."""
    keyed = train.join(demographics.select("customer_id", "age_range", "income_bracket"),
                       "customer_id", "left")
    return (keyed.groupBy("age_range", "income_bracket")
            .agg(F.count(F.lit(1)).alias("n_offers"), F.count_distinct("customer_id").alias("n_customers"),
                 _redeemed().alias("n_redeemed"))
            .withColumn("rate", F.col("n_redeemed") / F.col("n_offers")))


def repeat_offer_pairs(offers: DataFrame) -> DataFrame:
    """Coupon-customer pairs offered two or more times, with campaigns, test offers and redemptions."""
    per_pair = offers.groupBy("coupon_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_offers"), F.count_distinct("campaign_id").alias("n_campaigns"),
        F.count_if(~F.col("is_train")).alias("n_test"), _redeemed().alias("n_redeemed"))
    return per_pair.filter(F.col("n_offers") >= 2)


def monthly_customer_spend(typed_lines: DataFrame) -> DataFrame:
    """Per customer and month of a real date: lines, distinct items, spend and strict discount sums."""
    dated = typed_lines.filter(F.col("date").isNotNull())
    return dated.groupBy("customer_id", F.trunc("date", "month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("item_id").alias("n_items"),
        F.sum("selling_price").alias("spend"),
        strict_sum("coupon_discount").alias("coupon_discount"),
        strict_sum("other_discount").alias("other_discount"))


def top_coupon_items(coupon_items: DataFrame, item_stats: DataFrame, k: int = 5) -> DataFrame:
    """Each coupon's ``k`` distinct mapped items with the most purchase lines; ties to the smaller id.

    The filter on the row number lets Spark limit each group map-side before
    the shuffle, so a coupon with very many items sends at most ``k`` rows per
    input partition.
    """
    rows = (coupon_item_pairs(coupon_items)
            .join(item_stats.select("item_id", "n_lines"), "item_id", "left")
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long")))
    w = Window.partitionBy("coupon_id").orderBy(F.col("n_lines").desc(), F.col("item_id").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("coupon_id", F.col("rank").cast("int").alias("rank"), "item_id", "n_lines"))


def coupon_reach(coupon_items: DataFrame, summary: DataFrame, sold_items: DataFrame) -> DataFrame:
    """Per coupon: distinct items, items sold, distinct buyers of any item, and their lines.

    ``sold_items`` holds each sold item_id once.  A purchase goes to its customer's task with the list
    of its item's coupons, and is only expanded to one row per coupon there.
    """
    pairs = coupon_item_pairs(coupon_items)
    items = (pairs.join(sold_items.withColumn("sold", F.lit(1)), "item_id", "left").groupBy("coupon_id")
             .agg(F.count(F.lit(1)).alias("n_items"), F.count("sold").alias("n_sold_items")))
    coupons = pairs.groupBy("item_id").agg(F.collect_list("coupon_id").alias("coupons"))
    bought = (summary.join(coupons, "item_id").select("customer_id", "n_lines", "coupons").repartition("customer_id")
              .select("customer_id", "n_lines", F.explode("coupons").alias("coupon_id")))
    buyers = (bought.groupBy("customer_id", "coupon_id").agg(F.sum("n_lines").alias("n_lines"))
              .groupBy("coupon_id").agg(F.count("customer_id").alias("n_buyers"), F.sum("n_lines").alias("n_lines")))
    return (items.join(buyers, "coupon_id", "left")
            .select("coupon_id", "n_items", "n_sold_items",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_buyers", "n_lines"]]))


def campaign_lift_by_type(offers: DataFrame, typed_campaigns: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Redemption rate and discounted-line share by campaign type and calendar month of the campaign start.

    Compares X and Y campaigns.  Per campaign: train and test offers,
    redemptions, and the purchase lines its offered customers (train or test)
    made from its start day to its end day inclusive, with how many carried a
    coupon discount (a NULL discount counts as not discounted).  Campaigns
    then roll up to (campaign_type, campaign_month); a campaign absent from the
    campaign table, or one with an unreadable start, lands in the NULL group.

    The lines are reduced to (customer, day) counts first, and each campaign
    is expanded into its days, so the window test is an equi-join on
    (customer, day): its input grows with campaign length, not with the
    length of a customer's purchase history, and no pairs are filtered out.
    """
    camps = typed_campaigns.select("campaign_id", "campaign_type", "start_date", "end_date")
    per_campaign = offers.groupBy("campaign_id").agg(
        F.count_if(F.col("is_train")).alias("n_train_offers"),
        F.count_if(~F.col("is_train")).alias("n_test_offers"),
        _redeemed().alias("n_redeemed"))
    daily = (typed_lines.filter(F.col("date").isNotNull())
             .groupBy("customer_id", F.col("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.count_if(F.col("coupon_discount") < 0).alias("n_discounted")))
    # One row per campaign day (bounded by the campaign table and campaign length); a
    # window with a missing or reversed date has no days.
    days = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    campaign_days = camps.select("campaign_id", F.explode(days).alias("day"))
    targeted = offers.select("campaign_id", "customer_id").distinct()
    in_window = (targeted.join(campaign_days, "campaign_id")
                 .join(daily, ["customer_id", "day"])
                 .groupBy("campaign_id")
                 .agg(F.sum("n_lines").alias("n_window_lines"),
                      F.sum("n_discounted").alias("n_discounted_lines")))
    campaigns = (camps.join(per_campaign, "campaign_id", "full")
                 .join(in_window, "campaign_id", "left"))
    zero = F.lit(0).cast("long")
    totals = [F.sum(F.coalesce(c, zero)).alias(c) for c in
              ["n_train_offers", "n_test_offers", "n_redeemed", "n_window_lines", "n_discounted_lines"]]
    rolled = campaigns.groupBy("campaign_type", F.trunc("start_date", "month").alias("campaign_month")).agg(
        F.count(F.lit(1)).alias("n_campaigns"), *totals)
    return rolled.select(
        "campaign_type", "campaign_month", "n_campaigns", "n_train_offers", "n_test_offers", "n_redeemed",
        F.when(F.col("n_train_offers") > 0, F.col("n_redeemed") / F.col("n_train_offers"))
        .alias("redemption_rate"),
        "n_window_lines", "n_discounted_lines",
        F.when(F.col("n_window_lines") > 0, F.col("n_discounted_lines") / F.col("n_window_lines"))
        .alias("discounted_share"))


def redemption_by_affinity_band(affinity: DataFrame, train: DataFrame, bands: int = 10) -> DataFrame:
    """Redemption rate of train offers by band of category affinity.

    Band ``b`` holds affinities in [(b-1)/bands, b/bands), with 1.0 in the top
    band; offers to customers without purchases (NULL affinity) form the NULL
    band.  ``affinity`` is the per-offer output of
    :func:`offerlens.operators.baskets.customer_coupon_affinity`.
    """
    # least() skips NULLs, so the NULL band is kept explicitly.
    band = F.when(F.col("affinity").isNotNull(),
                  F.least(F.floor(F.col("affinity") * bands) + 1, F.lit(bands))).cast("int")
    labelled = affinity.filter(F.col("is_train")).join(train.select("id", "redemption_status"), "id")
    return (labelled.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_offers"), _redeemed().alias("n_redeemed"),
                 F.avg("affinity").alias("mean_affinity"))
            .withColumn("rate", F.col("n_redeemed") / F.col("n_offers")))


def affinity_drift_by_campaign_type(affinity: DataFrame, typed_campaigns: DataFrame) -> DataFrame:
    """Category affinity of train against test offers, per campaign type.

    Shows whether the customers targeted in the scored campaigns buy in the
    coupons' departments as much as those in the training campaigns.  Per
    (campaign_type, part): offers, offers to customers without purchases,
    mean and population standard deviation of the affinity where defined.
    Offers of campaigns absent from the campaign table have a NULL type.
    """
    part = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    typed = affinity.join(typed_campaigns.select("campaign_id", "campaign_type"), "campaign_id", "left")
    return (typed.groupBy("campaign_type", part.alias("part"))
            .agg(F.count(F.lit(1)).alias("n_offers"),
                 F.count_if(F.col("affinity").isNull()).alias("n_no_purchases"),
                 F.avg("affinity").alias("mean_affinity"),
                 F.stddev_pop("affinity").alias("sd_affinity")))


def coupon_discount_timing(offers: DataFrame, typed_campaigns: DataFrame, coupon_items: DataFrame,
                           typed_lines: DataFrame) -> DataFrame:
    """Per offered coupon, its items' coupon-discounted lines and how many fell inside its campaigns.

    A coupon's campaigns are those it was offered in (train or test).  Lines
    count when they carry a coupon discount and have a real date; a line falls
    inside when its day lies in any of the coupon's campaign windows (start
    and end inclusive), counted once even where windows overlap.  Output:
    coupon_id, n_campaigns, n_items, n_discounted_lines, n_in_campaign and
    share_in_campaign (NULL when the items have no discounted lines).

    Discounted lines are reduced to (item, day) counts, so the hot item holds
    at most one row per day.  Campaigns are expanded into distinct (coupon,
    day) rows, bounded by campaign length, and matched to item days with an
    equi-join on (item, day); no line is paired with a window it misses.
    """
    item_days = (typed_lines.filter(F.col("date").isNotNull() & (F.col("coupon_discount") < 0))
                 .groupBy("item_id", F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    pairs = coupon_item_pairs(coupon_items)
    offered = offers.select("coupon_id", "campaign_id").distinct()
    per_coupon = offered.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("n_campaigns"))
    n_items = pairs.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("n_items"))
    item_totals = item_days.groupBy("item_id").agg(F.sum("n").alias("n"))
    totals = (pairs.join(item_totals, "item_id").groupBy("coupon_id")
              .agg(F.sum("n").alias("n_discounted_lines")))
    days = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    campaign_days = typed_campaigns.select("campaign_id", F.explode(days).alias("day"))
    coupon_days = offered.join(campaign_days, "campaign_id").select("coupon_id", "day").distinct()
    inside = (coupon_days.join(pairs, "coupon_id").join(item_days, ["item_id", "day"])
              .groupBy("coupon_id").agg(F.sum("n").alias("n_in_campaign")))
    zero = F.lit(0).cast("long")
    out = (per_coupon.join(n_items, "coupon_id", "left").join(totals, "coupon_id", "left")
           .join(inside, "coupon_id", "left")
           .select("coupon_id", "n_campaigns",
                   *[F.coalesce(c, zero).alias(c) for c in ["n_items", "n_discounted_lines", "n_in_campaign"]]))
    return out.withColumn("share_in_campaign", F.when(F.col("n_discounted_lines") > 0,
                                                      F.col("n_in_campaign") / F.col("n_discounted_lines")))
