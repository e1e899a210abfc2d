"""Declared schemas of the seven raw tables.

Columns are always addressed by name and cast to these types on read, so a
file with narrower integers or columns in another order loads the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("brand", T.LongType()),
    T.StructField("brand_type", T.StringType()),
    T.StructField("category", T.StringType()),
])

COUPON_ITEMS = T.StructType([
    T.StructField("coupon_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

DEMOGRAPHICS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("rented", T.IntegerType()),
    T.StructField("family_size", T.StringType()),
    T.StructField("no_of_children", T.StringType()),
    T.StructField("income_bracket", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("selling_price", T.DoubleType()),
    T.StructField("other_discount", T.DoubleType()),
    T.StructField("coupon_discount", T.DoubleType()),
])

TRAIN_OFFERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("redemption_status", T.IntegerType()),
])

TEST_OFFERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
])

# Table name -> schema, under the names the files carry.
RAW_TABLES: dict[str, T.StructType] = {
    "campaign_data": CAMPAIGNS,
    "item_data": ITEMS,
    "coupon_item_mapping": COUPON_ITEMS,
    "customer_demographics": DEMOGRAPHICS,
    "customer_transactions": TRANSACTIONS,
    "train_offers": TRAIN_OFFERS,
    "test_offers": TEST_OFFERS,
}
