"""Testing the redemption models the way they are used: on campaigns that start after all those they learnt from.

The feature plan takes an offer's whole purchase history, later purchases included.
Here every feature is as of the day the offer's campaign started.  Purchase lines
are reduced once to partial sums per customer, item, month and period, a period being
the time between two campaign starts.  The state at a start is the sum of the periods
before it.

The plan itself is that of ``plans.features``.  Customers, coupons, items, brands and
categories are given to it as pairs of a day and an id, so that each is looked
up as it was on that day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_ymd
from offerlens.operators.baskets import common_item_rows, offer_pairs
from offerlens.operators.encoding import frequency_encode
from offerlens.operators.offers import OFFER_COLUMNS, enrich_offers, union_offers
from offerlens.operators.profiles import coupon_summary
from offerlens.operators.purchases import customer_item_summary, item_table, month_discounts_from_summary
from offerlens.plans import model
from offerlens.plans.features import FeatureInputs, feature_table
from offerlens.session import materialize
from offerlens.sources.tables import RawTables, read_tables
from offerlens.sources.typed import typed_campaigns


def split_by_start(tables: RawTables) -> RawTables:
    """The train offers parted by campaign: those of the later half take the place of the test offers.

    Campaigns with offers and a known start are ordered by it, ties by id; of an odd number the
    middle one counts as earlier.  Offers of other campaigns are left out.
    """
    starts = (typed_campaigns(tables.campaigns).filter("start_date IS NOT NULL")
              .join(tables.train.select("campaign_id").distinct(), "campaign_id", "left_semi"))
    # One row per campaign, so one task orders them all.
    everything = Window.partitionBy(F.lit(0))
    ranked = starts.select("campaign_id", (
        F.row_number().over(everything.orderBy("start_date", "campaign_id"))
        > F.ceil(F.count(F.lit(1)).over(everything) / 2)).alias("later"))
    offers = tables.train.join(ranked, "campaign_id").select(*tables.train.columns, "later")
    return replace(tables, train=offers.filter("NOT later").drop("later"),
                   test=offers.filter("later").drop("later", "redemption_status"))


def _on(day: Column | str, column: str) -> Column:
    """The value of ``column`` as of a day, under the column's own name."""
    day = F.col(day) if isinstance(day, str) else day
    return F.struct(day.alias("day"), F.col(column).alias("id")).alias(column)


def _later(starts: list[dt.date], than: Column) -> Column:
    return F.filter(F.array(*map(F.lit, starts)).cast("array<date>"), lambda start: start > than)


def inputs_by_start(tables: RawTables) -> FeatureInputs:
    """The intermediates of the feature plan with every id paired with a campaign start.

    The driver holds the distinct starts, at most one per campaign.  Item and coupon values are
    kept for each start; a customer's only for the starts of campaigns they got an offer in.
    """
    campaigns = typed_campaigns(tables.campaigns)
    enriched = materialize(
        enrich_offers(union_offers(tables.train, tables.test), campaigns, tables.demographics), "enriched_offers")
    starts = sorted(r.start_date for r in enriched.select("start_date").distinct().collect())

    day = parse_ymd("date")
    lines = tables.transactions.withColumn("_from", F.array_min(_later(starts, day))).filter("_from IS NOT NULL")
    periods = materialize(
        customer_item_summary(lines.withColumn("customer_id", _on("_from", "customer_id")), by_month=True)
        .select("*", F.col("customer_id.day").alias("first_start"), F.col("customer_id.id").alias("customer"))
        .drop("customer_id"), "purchase_periods")

    states = [c for c in periods.columns if c not in ("customer", "item_id", "month", "first_start")]
    by_item = periods.groupBy("item_id", "first_start").agg(*[F.sum(c).alias(c) for c in states])
    by_item = by_item.withColumn("start", F.explode(_later(starts, F.date_sub("first_start", 1))))
    known = tables.items.select("item_id", "brand", "brand_type", "category")
    # Sold items that the item table lacks get a row too, so that their missing brand is one of that day.
    items = (by_item.select("item_id", "start").distinct().join(known, "item_id", "left")
             .select(*(_on("start", c) for c in ("item_id", "brand", "category")), "brand_type"))
    items = materialize(items, "items_by_start")
    stats = materialize(item_table(by_item.withColumn("item_id", _on("start", "item_id")), items), "item_table")

    got_offers = enriched.select("customer_id", F.col("start_date").alias("start")).distinct()
    summary = (periods.join(got_offers, (F.col("customer") == F.col("customer_id")) & (F.col("first_start") <= F.col("start")))
               .select(_on("start", "customer_id"), _on("start", "item_id"), "month", *states))
    summary = materialize(summary, "purchase_summary")
    mapping = (tables.coupon_items.withColumn("start", F.explode(F.array(*map(F.lit, starts)).cast("array<date>")))
               .select(_on("start", "coupon_id"), _on("start", "item_id")))
    keyed = enriched.select(*[_on("start_date", c) if c in ("coupon_id", "customer_id") else c for c in enriched.columns])
    offers = keyed.select(*OFFER_COLUMNS)
    profiled = (enriched.select("customer_id", "coupon_id").join(got_offers, "customer_id")
                .select(_on("start", "customer_id"), _on("start", "coupon_id")))
    # Coupon and customer of an offer are of one day, so their items are compared without it.
    common = common_item_rows(offer_pairs(offers), *(
        df.withColumn("item_id", F.col("item_id.id")) for df in (mapping, summary.select("customer_id", "item_id"))))
    return FeatureInputs(
        offers=offers, enriched=keyed, campaigns=campaigns, summary=summary, items=stats,
        coupons=materialize(coupon_summary(mapping, stats), "coupon_summary"),
        month_discounts=month_discounts_from_summary(summary),
        common_rows=common.withColumn("item_id", _on("customer_id.day", "item_id")),
        profiled_offers=profiled)


def features_before_start(tables: RawTables) -> DataFrame:
    """The offer feature table, with purchases counted only up to the day before each offer's campaign started.

    Every offer's campaign must have a known start.  How often an attribute occurs among the
    offers is no purchase feature and covers all of them.
    """
    inputs = inputs_by_start(tables)
    features = feature_table(replace(tables, items=inputs.items), inputs=inputs)
    ids = ["coupon_id", "customer_id"]
    counts = frequency_encode(union_offers(tables.train, tables.test), ids, keep=["id"], never_null=frozenset(ids))
    return features.drop(*ids).join(counts, "id").select(features.columns)


def campaign_backtest(spark: SparkSession, folder: str, params: model.BoostingParams | None = None) -> DataFrame:
    """Score the later half of the past campaigns with models fitted on the earlier half.

    One row per offer of the later campaigns: id, campaign_id, redemption_status and score, the
    mean probability of the fold models.  ``score`` is NULL where the earlier offers are all
    redeemed or all not, as there is nothing to learn then.
    """
    tables = read_tables(spark, folder)
    parted = split_by_start(tables)
    held_out = tables.train.join(parted.test.select("id"), "id", "left_semi").select("id", "campaign_id", "redemption_status")
    if parted.train.select("redemption_status").distinct().count() < 2:
        return held_out.withColumn("score", F.lit(None).cast("double"))
    trained = model.train_folds(spark, folder, lambda: features_before_start(parted), params, "backtests")
    return materialize(held_out.join(model.test_scores(trained), "id", "left"), "backtest_scores")
