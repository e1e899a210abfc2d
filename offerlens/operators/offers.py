"""Offer-side operators: train/test union, enrichment and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OFFER_COLUMNS = ["id", "is_train", "campaign_id", "coupon_id", "customer_id", "redemption_status"]
DEMOGRAPHIC_COLUMNS = ["age_range", "marital_status", "rented", "family_size",
                       "no_of_children", "income_bracket"]


def union_offers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test offers as one frame, tagged with ``is_train``; test labels are NULL."""
    tagged_train = train.withColumn("is_train", F.lit(True))
    tagged_test = (test.withColumn("is_train", F.lit(False))
                   .withColumn("redemption_status", F.lit(None).cast("int")))
    return tagged_train.unionByName(tagged_test).select(*OFFER_COLUMNS)


def enrich_offers(offers: DataFrame, typed_campaigns: DataFrame, demographics: DataFrame) -> DataFrame:
    """Attach campaign type and dates and the customer's demographics; unmatched stay NULL.

    Both lookups are left joins on dimension keys; the planner broadcasts them
    when their measured size is under the broadcast threshold and falls back to
    a shuffle join otherwise.
    """
    camps = typed_campaigns.select("campaign_id", "campaign_type", "start_date", "end_date")
    return (offers
            .join(camps, "campaign_id", "left")
            .join(demographics.select("customer_id", *DEMOGRAPHIC_COLUMNS), "customer_id", "left")
            .select(*OFFER_COLUMNS, "campaign_type", "start_date", "end_date", *DEMOGRAPHIC_COLUMNS))


def split_train_test(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train rows with labels and test rows without, from a table with ``is_train``."""
    train = features.filter(F.col("is_train"))
    test = features.filter(~F.col("is_train")).drop("redemption_status")
    return train, test
