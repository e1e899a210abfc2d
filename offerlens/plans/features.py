"""The 33-feature offer table and the reports built on it.

One row per offer of train and test.  The plan joins one feature table per
grain to the offers: coupon features (one aggregation per coupon over the
mapping table), customer features (rollups of the purchase summary), pair
features (coupon items the customer bought), the campaign-month feature and
the nine frequencies.  Consecutive joins share a key, so the offers are
shuffled once per grain rather than once per feature.

``keys="raw"`` matches every lookup on the real ids.  ``keys="as_written"``
keeps the key handling the features were first defined with, which replaced
coupon and customer ids with their frequencies before the later lookups; ten
features change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.baskets import common_item_rows, offer_pairs
from offerlens.operators.encoding import OFFER_ATTRIBUTES, add_frequencies
from offerlens.operators.offers import OFFER_COLUMNS, enrich_offers, union_offers
from offerlens.operators.profiles import (
    common_item_pair_profile,
    coupon_features,
    coupon_summary,
    customer_offer_profile,
)
from offerlens.operators.purchases import (
    customer_history,
    customer_item_summary,
    item_table,
    month_discounts_from_summary,
)
from offerlens.session import materialize as write_table
from offerlens.sources.tables import RawTables
from offerlens.sources.typed import typed_campaigns

FEATURES = [
    "campaign_id", "coupon_id", "customer_id", "campaign_type", "age_range", "marital_status",
    "rented", "family_size", "no_of_children", "income_bracket",
    "avg_price", "avg_disc", "avg_price_common", "avg_disc_common", "count_item",
    "past_price", "past_disc", "past_quant", "past_odisc", "past_brand", "past_discperbrand",
    "cat_price_custom", "cat_disc_custom", "brand_price_custom", "brand_disc_custom",
    "cat_price_coupon", "cat_disc_coupon", "brand_price_coupon", "brand_disc_coupon",
    "local_type_count", "estab_type_count", "disc_count_custom", "disc_count_month",
]
# Features that all offers of a customer share, and those that all offers of a coupon share.
CUSTOMER_FEATURES = ["customer_id", "age_range", "marital_status", "rented", "family_size", "no_of_children",
                     "income_bracket", "past_price", "past_disc", "past_quant", "past_odisc", "past_brand",
                     "past_discperbrand", "cat_price_custom", "cat_disc_custom", "brand_price_custom",
                     "brand_disc_custom", "disc_count_custom"]
COUPON_FEATURES = ["coupon_id", "avg_price", "avg_disc", "count_item", "cat_price_coupon", "cat_disc_coupon",
                   "brand_price_coupon", "brand_disc_coupon", "local_type_count", "estab_type_count"]
KEY_COLUMNS = ["id", "is_train", "redemption_status"]
# Features that change when ids are replaced by their frequencies before the later lookups.
KEY_SENSITIVE = ["cat_price_custom", "cat_disc_custom", "brand_price_custom", "brand_disc_custom",
                 "cat_price_coupon", "cat_disc_coupon", "brand_price_coupon", "brand_disc_coupon",
                 "disc_count_custom", "disc_count_month"]
ID_COLUMNS = frozenset({"campaign_id", "coupon_id", "customer_id"})


@dataclass(frozen=True)
class FeatureInputs:
    """The intermediate tables the feature plan is built from, shared by several queries.

    ``profiled_offers`` are the offers whose coupons make up a customer's profile; all offers if not given.
    """

    offers: DataFrame
    enriched: DataFrame
    campaigns: DataFrame
    summary: DataFrame
    items: DataFrame
    coupons: DataFrame
    month_discounts: DataFrame
    common_rows: DataFrame
    profiled_offers: DataFrame | None = None


def feature_inputs(tables: RawTables, materialize: bool = True, monthly: DataFrame | None = None) -> FeatureInputs:
    """The shared intermediates of the feature plan.

    ``monthly`` is the (customer, item, month) summary where it is already stored; the purchase lines aren't read then.

    The purchase lines are reduced once to a (customer, item, month) summary
    and the offers are enriched once; with ``materialize`` both are written
    as parquet tables to the shared folder and read back, as are the item
    table and the per-coupon summary built from them.  Every history feature then reads the
    small summary instead of rescanning the lines: Catalyst prunes each
    consumer's columns differently, so without the written tables the consumers
    would not share one exchange and the largest table would be scanned and
    shuffled once per feature.
    """
    campaigns = typed_campaigns(tables.campaigns)
    enriched = enrich_offers(union_offers(tables.train, tables.test), campaigns, tables.demographics)
    if monthly is None:
        monthly = customer_item_summary(tables.transactions, by_month=True)
    if materialize:
        enriched = write_table(enriched, "enriched_offers")
        monthly = write_table(monthly, "purchase_summary")
    offers = enriched.select(*OFFER_COLUMNS)
    # Every consumer sums partial states or tests existence, so month rows merge on their own.
    summary = monthly
    items = item_table(summary, tables.items)
    coupons = coupon_summary(tables.coupon_items, items)
    if materialize:
        # One row per sold item and per coupon: small, and each is read by several features,
        # which would otherwise each rebuild it from the summary with their own pruning.
        items = write_table(items, "item_table")
        coupons = write_table(coupons, "coupon_summary")
    return FeatureInputs(
        offers=offers,
        enriched=enriched,
        campaigns=campaigns,
        summary=summary,
        items=items,
        coupons=coupons,
        month_discounts=month_discounts_from_summary(monthly),
        common_rows=common_item_rows(offer_pairs(offers), tables.coupon_items,
                                     summary.select("customer_id", "item_id")),
    )


def customer_features(inputs: FeatureInputs, items: DataFrame) -> DataFrame:
    """History and discount-count features, one row per customer with purchases, from one rollup."""
    return customer_history(inputs.summary, items, discount_count=True)


def feature_table(tables: RawTables, keys: str = "raw", inputs: FeatureInputs | None = None,
                  candidates: DataFrame | None = None) -> DataFrame:
    """The offer feature table: id, is_train, redemption_status and the 33 features.

    ``candidates`` are further offers, enriched like the known ones, to describe in their place.  They change no
    feature: counts and means stay those of the known offers, and what no known offer has counts 0.
    """
    if keys not in ("raw", "as_written"):
        raise ValueError("keys must be 'raw' or 'as_written'")
    if candidates is not None and keys != "raw":
        raise ValueError("candidates are described by their real ids")
    inputs = inputs or feature_inputs(tables)
    # Id frequencies are joined together with the other features of the same key, so the
    # offers are shuffled once per key; the other seven frequencies join small count tables.
    others = [c for c in OFFER_ATTRIBUTES if c not in ("coupon_id", "customer_id")]
    described, common_rows, side = inputs.enriched, inputs.common_rows, "left"
    if candidates is not None:
        # Their coupons and customers may be in no known offer and still have items and a history.
        described, side = candidates, "full"
        common_rows = common_item_rows(offer_pairs(candidates), tables.coupon_items,
                                       inputs.summary.select("customer_id", "item_id"))
    base = add_frequencies(described, others, "freq_", ID_COLUMNS, counted=inputs.enriched)
    coupon_freq = inputs.offers.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("freq_coupon_id"))
    customer_freq = inputs.offers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("freq_customer_id"))
    coupons = coupon_features(inputs.coupons)
    price_cols = ["avg_price", "avg_disc", "local_type_count", "estab_type_count", "count_item"]
    attr_cols = ["cat_price_coupon", "cat_disc_coupon", "brand_price_coupon", "brand_disc_coupon"]
    customers = customer_features(inputs, tables.items)
    history_cols = ["past_price", "past_disc", "past_quant", "past_odisc", "past_brand",
                    "past_discperbrand"]
    custom_cols = ["cat_price_custom", "cat_disc_custom", "brand_price_custom", "brand_disc_custom"]
    pairs = common_item_pair_profile(common_rows, inputs.items)

    if keys == "raw":
        coupon_key, customer_key = "coupon_id", "customer_id"
        coupon_side = coupon_freq.join(coupons.select("coupon_id", *price_cols, *attr_cols), "coupon_id", side)
        profile = customer_offer_profile(inputs.profiled_offers or inputs.offers, inputs.coupons)
        customer_side = (customer_freq
                         .join(customers.select("customer_id", *history_cols, "disc_count_custom"),
                               "customer_id", side)
                         .join(profile, "customer_id", "left"))
        out = base.join(coupon_side, "coupon_id", "left").join(customer_side, "customer_id", "left")
    else:
        coupon_key, customer_key = "freq_coupon_id", "freq_customer_id"
        coupon_side = coupon_freq.join(coupons.select("coupon_id", *price_cols), "coupon_id", "left")
        customer_side = customer_freq.join(customers.select("customer_id", *history_cols), "customer_id", "left")
        out = base.join(coupon_side, "coupon_id", "left").join(customer_side, "customer_id", "left")
        by_freq_coupon = coupons.select(F.col("coupon_id").alias(coupon_key), *attr_cols)
        out = out.join(by_freq_coupon, coupon_key, "left")
        keyed = inputs.offers.join(coupon_freq, "coupon_id").join(customer_freq, "customer_id")
        profile = customer_offer_profile(keyed, inputs.coupons, customer_col=customer_key,
                                         coupon_col=coupon_key)
        by_freq_customer = (customers.select(F.col("customer_id").alias(customer_key), "disc_count_custom")
                            .join(profile, customer_key, "full"))
        out = out.join(by_freq_customer, customer_key, "left")

    out = out.join(pairs, ["coupon_id", "customer_id"], "left")
    # The campaign's end month, then the customer's discounted lines in that month of any year;
    # a NULL end month matches only the customer's NULL-month group.
    out = out.join(inputs.campaigns.select("campaign_id", "end_month"), "campaign_id", "left")
    months = inputs.month_discounts.select(
        F.col("customer_id").alias("_m_customer"), F.col("month").alias("_m_month"),
        F.col("disc_lines").alias("disc_count_month"))
    out = out.join(months, (F.col(customer_key) == F.col("_m_customer"))
                   & F.col("end_month").eqNullSafe(F.col("_m_month")), "left")
    return out.select(
        *KEY_COLUMNS,
        *[F.coalesce(f"freq_{c}", F.lit(0)).alias(c) for c in OFFER_ATTRIBUTES],
        "income_bracket", "avg_price", "avg_disc", "avg_price_common", "avg_disc_common",
        F.coalesce("count_item", F.lit(0)).cast("long").alias("count_item"),
        *history_cols, *custom_cols, *attr_cols,
        F.col("local_type_count").cast("long").alias("local_type_count"),
        F.col("estab_type_count").cast("long").alias("estab_type_count"),
        F.col("disc_count_custom").cast("long").alias("disc_count_custom"),
        F.col("disc_count_month").cast("long").alias("disc_count_month"),
    )


def train_test_split_report(features: DataFrame) -> DataFrame:
    """Per offer: its part, its label and how many of the 33 features are NULL."""
    n_null = sum(F.col(c).isNull().cast("int") for c in FEATURES)
    return features.select(
        "id", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test")).alias("part"),
        "redemption_status", n_null.cast("int").alias("n_null_features"))


def _long_features(features: DataFrame) -> DataFrame:
    """(part, feature, value) rows: the 33 features unpivoted into one value column."""
    part = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test")).alias("part")
    return features.select(part, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES
    ])).alias("f")).select("part", "f.feature", "f.value")


def feature_null_profile(features: DataFrame) -> DataFrame:
    """Per feature and part: rows, NULL rows and the NULL share."""
    return (_long_features(features).groupBy("feature", "part")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"))
            .withColumn("share", F.col("n_null") / F.col("n_rows")))


def offer_feature_drift(features: DataFrame) -> DataFrame:
    """Per feature: non-NULL count, mean and population sd in train and test, and the mean shift."""
    stats = (_long_features(features).groupBy("feature")
             .agg(*[agg for part in ("train", "test") for agg in (
                 F.count(F.when(F.col("part") == part, F.col("value"))).alias(f"n_{part}"),
                 F.avg(F.when(F.col("part") == part, F.col("value"))).alias(f"mean_{part}"),
                 F.stddev_pop(F.when(F.col("part") == part, F.col("value"))).alias(f"sd_{part}"))]))
    return stats.select("feature", "n_train", "n_test", "mean_train", "mean_test", "sd_train", "sd_test",
                        (F.col("mean_test") - F.col("mean_train")).alias("diff"))
