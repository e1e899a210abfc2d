"""Named jobs: each takes a session and the folder holding the raw tables.

Every job reads the whole tables from the folder it is given and returns a
DataFrame; nothing is collected to the driver.  Jobs that must persist
something (quarantine, refresh, stored models, streams) write below the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.ranking import auc_by_group, with_overall_group
from offerlens.operators import approx, baskets, encoding, offers, profiles, purchases, reports
from offerlens.plans import backtest
from offerlens.plans import features as feature_plan
from offerlens.session import materialize, work_path
from offerlens.streaming import jobs as stream_jobs
from offerlens.sources.tables import read_tables
from offerlens.sources.typed import (
    input_validation_report as validation_report,
    load_with_quarantine,
    typed_campaigns as type_campaigns,
    typed_transactions as type_transactions,
)


def _offers(t):
    return offers.union_offers(t.train, t.test)


def _summary(t):
    return purchases.customer_item_summary(t.transactions)


def _common_rows(t, offer_frame=None):
    o = offer_frame if offer_frame is not None else _offers(t)
    return baskets.common_item_rows(baskets.offer_pairs(o), t.coupon_items,
                                    _summary(t).select("customer_id", "item_id"))


# Typed sources and load checks

def typed_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns with typed dates (two-digit-year rule) and end month."""
    return type_campaigns(read_tables(spark, folder).campaigns)


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase line with a typed date and month; bad dates become NULL."""
    return type_transactions(read_tables(spark, folder).transactions)


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write loaded and quarantined purchase lines to two tables and return both."""
    out_dir = work_path(spark, "quarantine", unique=True)
    return load_with_quarantine(spark, read_tables(spark, folder).transactions, out_dir)


def input_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each load check, per raw table; the report is stored and read back."""
    return materialize(validation_report(read_tables(spark, folder)), "validation_report")


# Enrichment

def offer_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test offers with campaign and demographic attributes."""
    t = read_tables(spark, folder)
    return offers.enrich_offers(_offers(t), type_campaigns(t.campaigns), t.demographics)


def transaction_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed purchase line with brand, brand type and category."""
    t = read_tables(spark, folder)
    lines = type_transactions(t.transactions).drop("month")
    return lines.join(t.items, "item_id", "left").select(
        "date", "customer_id", "item_id", "quantity", "selling_price", "other_discount",
        "coupon_discount", "brand", "brand_type", "category")


def item_attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes each sold item carries after the item lookup."""
    t = read_tables(spark, folder)
    return purchases.item_attribute_variants(_summary(t), t.items)


def discounted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase line with its coupon-used flag."""
    return purchases.discounted_lines(read_tables(spark, folder).transactions)


# Baskets

def coupon_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct items per coupon."""
    return baskets.coupon_item_sets(read_tables(spark, folder).coupon_items)


def customer_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct items each customer ever bought."""
    return purchases.customer_item_sets(_summary(read_tables(spark, folder)))


def offer_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer with its coupon's and its customer's item sets."""
    t = read_tables(spark, folder)
    return baskets.offer_item_sets(_offers(t), baskets.coupon_item_sets(t.coupon_items),
                                   purchases.customer_item_sets(_summary(t)))


def offer_common_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer's coupon items the customer already bought."""
    t = read_tables(spark, folder)
    o = _offers(t)
    return baskets.offer_common_items(o, _common_rows(t, o))


def offer_common_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per offer and common item."""
    t = read_tables(spark, folder)
    o = _offers(t)
    return baskets.offer_common_item_rows(o, _common_rows(t, o))


def coupon_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items of each offer's coupon, 0 if unmapped."""
    t = read_tables(spark, folder)
    return baskets.coupon_item_count(_offers(t), t.coupon_items)


def offer_coupon_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every offer expanded to its coupon's mapping rows."""
    t = read_tables(spark, folder)
    return baskets.offer_coupon_item_rows(_offers(t), t.coupon_items)


# Item and coupon profiles

def item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, mean price and mean coupon discount per sold item."""
    return purchases.item_stats(_summary(read_tables(spark, folder)))


def coupon_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """avg_price and avg_disc per coupon."""
    t = read_tables(spark, folder)
    return profiles.coupon_price_profile(t.coupon_items, purchases.item_stats(_summary(t)))


def common_item_profile(spark: SparkSession, folder: str) -> DataFrame:
    """avg_price_common and avg_disc_common per offer."""
    t = read_tables(spark, folder)
    o = _offers(t)
    return profiles.common_item_profile(o, _common_rows(t, o), purchases.item_stats(_summary(t)))


def own_common_item_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The customer's own lines, price and discount on the coupon's items, per offer."""
    t = read_tables(spark, folder)
    return profiles.own_common_item_profile(_offers(t), t.coupon_items, _summary(t))


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold item, price and discount means over its category."""
    t = read_tables(spark, folder)
    return purchases.category_stats(_summary(t), t.items)


def brand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold item, price and discount means over its brand."""
    t = read_tables(spark, folder)
    return purchases.brand_stats(_summary(t), t.items)


def coupon_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """cat_*_coupon and brand_*_coupon per coupon."""
    t = read_tables(spark, folder)
    return profiles.coupon_attribute_profile(t.coupon_items, purchases.item_table(_summary(t), t.items))


def customer_offer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """cat_*_custom and brand_*_custom per offered customer."""
    t = read_tables(spark, folder)
    coupons = profiles.coupon_summary(t.coupon_items, purchases.item_table(_summary(t), t.items))
    return profiles.customer_offer_profile(_offers(t), coupons)


def brand_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Local and established distinct items per coupon."""
    t = read_tables(spark, folder)
    return profiles.brand_type_counts(t.coupon_items, purchases.item_table(_summary(t), t.items))


# Customer history

def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """past_* features per customer."""
    t = read_tables(spark, folder)
    return purchases.customer_history(_summary(t), t.items)


def customer_brand_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and mean coupon discount per customer and brand."""
    t = read_tables(spark, folder)
    return purchases.customer_brand_discount(purchases.line_states(t.transactions), t.items)


def customer_discount_count(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon-discounted lines per customer."""
    return purchases.customer_discount_count(_summary(read_tables(spark, folder)))


def customer_month_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and discounted lines per customer and calendar month."""
    return purchases.customer_month_discounts(read_tables(spark, folder).transactions)


def monthly_discount_count(spark: SparkSession, folder: str) -> DataFrame:
    """disc_count_month per offer."""
    t = read_tables(spark, folder)
    return profiles.monthly_discount_count(_offers(t), type_campaigns(t.campaigns),
                                           purchases.customer_month_discounts(t.transactions))


def pre_campaign_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, the customer's history before the campaign started."""
    t = read_tables(spark, folder)
    return profiles.pre_campaign_history(_offers(t), type_campaigns(t.campaigns),
                                         type_transactions(t.transactions))


def campaign_window_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, the customer's purchases of the coupon's items during the campaign."""
    t = read_tables(spark, folder)
    return profiles.campaign_window_purchases(_offers(t), type_campaigns(t.campaigns), t.coupon_items,
                                              type_transactions(t.transactions))


# Encoders

def frequency_encode_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The nine offer attributes replaced by their frequencies."""
    t = read_tables(spark, folder)
    enriched = offers.enrich_offers(_offers(t), type_campaigns(t.campaigns), t.demographics)
    return encoding.frequency_encode(enriched, encoding.OFFER_ATTRIBUTES, keep=["id"],
                                     never_null=feature_plan.ID_COLUMNS)


def label_encode_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The nine offer attributes replaced by sorted integer codes."""
    t = read_tables(spark, folder)
    enriched = offers.enrich_offers(_offers(t), type_campaigns(t.campaigns), t.demographics)
    return encoding.label_encode(enriched, encoding.OFFER_ATTRIBUTES, keep=["id"])


# Feature table and its reports

def coupon_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 33-feature table on raw ids, stored and read back."""
    return materialize(feature_plan.feature_table(read_tables(spark, folder), keys="raw"), "features")


def coupon_feature_table_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The 33-feature table with ids replaced by frequencies before the later lookups, stored and read back."""
    return materialize(feature_plan.feature_table(read_tables(spark, folder), keys="as_written"), "features")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write train features with labels and test features without; report both parts."""
    table = feature_plan.feature_table(read_tables(spark, folder))
    out_dir = work_path(spark, "feature_split", unique=True)
    train, test = offers.split_train_test(table)
    train.write.mode("errorifexists").parquet(f"{out_dir}/train")
    test.write.mode("errorifexists").parquet(f"{out_dir}/test")
    back = (spark.read.parquet(f"{out_dir}/train")
            .unionByName(spark.read.parquet(f"{out_dir}/test"), allowMissingColumns=True))
    return feature_plan.train_test_split_report(back)


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share of each feature in train and test."""
    return feature_plan.feature_null_profile(feature_plan.feature_table(read_tables(spark, folder)))


def offer_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature distribution shift between train and test offers."""
    return feature_plan.offer_feature_drift(feature_plan.feature_table(read_tables(spark, folder)))


# Reports

def campaign_redemption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Offers, redemptions and rate per train campaign."""
    t = read_tables(spark, folder)
    return reports.campaign_redemption_rates(t.train, type_campaigns(t.campaigns))


def daily_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily purchase totals per category."""
    t = read_tables(spark, folder)
    return reports.daily_category_sales(type_transactions(t.transactions), t.items)


def customer_redemption_history(spark: SparkSession, folder: str) -> DataFrame:
    """Offers received and coupons redeemed per customer."""
    t = read_tables(spark, folder)
    return reports.customer_redemption_history(_offers(t))


def redemption_by_common_items(spark: SparkSession, folder: str) -> DataFrame:
    """Train redemption rate by number of already-bought coupon items."""
    t = read_tables(spark, folder)
    train = _offers(t).filter(F.col("is_train"))
    counts = baskets.common_item_counts(train, _common_rows(t, train))
    return reports.redemption_by_common_items(counts)


def redemption_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Train redemption rate by age range and income bracket."""
    t = read_tables(spark, folder)
    return reports.redemption_by_segment(t.train, t.demographics)


def repeat_offer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon-customer pairs offered more than once."""
    return reports.repeat_offer_pairs(_offers(read_tables(spark, folder)))


def monthly_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, discounts and lines per customer and month."""
    return reports.monthly_customer_spend(type_transactions(read_tables(spark, folder).transactions))


def top_coupon_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each coupon's five most-bought items."""
    t = read_tables(spark, folder)
    return reports.top_coupon_items(t.coupon_items, purchases.item_stats(_summary(t)))


def coupon_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Items, sold items, buyers and lines per coupon."""
    t = read_tables(spark, folder)
    return reports.coupon_reach(t.coupon_items, _summary(t), t.transactions.select("item_id").distinct())


def customer_coupon_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, the share of the customer's purchase lines in the coupon's item categories."""
    t = read_tables(spark, folder)
    return baskets.customer_coupon_affinity(_offers(t), t.coupon_items, _summary(t), t.items)


def campaign_lift_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Redemption rate and in-campaign discounted-line share by campaign type and start month."""
    t = read_tables(spark, folder)
    return reports.campaign_lift_by_type(_offers(t), type_campaigns(t.campaigns),
                                         type_transactions(t.transactions))


def redemption_by_affinity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Train redemption rate by band of the offer's category affinity."""
    t = read_tables(spark, folder)
    train = _offers(t).filter(F.col("is_train"))
    affinity = baskets.customer_coupon_affinity(train, t.coupon_items, _summary(t), t.items)
    return reports.redemption_by_affinity_band(affinity, t.train)


def affinity_drift_by_campaign_type(spark: SparkSession, folder: str) -> DataFrame:
    """Category affinity of train against test offers, per campaign type."""
    t = read_tables(spark, folder)
    affinity = baskets.customer_coupon_affinity(_offers(t), t.coupon_items, _summary(t), t.items)
    return reports.affinity_drift_by_campaign_type(affinity, type_campaigns(t.campaigns))


def coupon_discount_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Per offered coupon, its items' discounted lines and the share inside its campaigns."""
    t = read_tables(spark, folder)
    return reports.coupon_discount_timing(_offers(t), type_campaigns(t.campaigns), t.coupon_items,
                                          type_transactions(t.transactions))


def discount_signal_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the customer's discounted-line count against redemption, per campaign and overall."""
    t = read_tables(spark, folder)
    counts = purchases.customer_discount_count(_summary(t))
    buyers = _summary(t).select("customer_id").distinct()
    scored = (t.train.select("campaign_id", "customer_id", "redemption_status")
              .join(counts, "customer_id", "left")
              .join(buyers.withColumn("_buyer", F.lit(True)), "customer_id", "left")
              .withColumn("score", F.when(F.col("_buyer").isNull(), F.lit(0))
                          .otherwise(F.col("disc_count_custom")).cast("double")))
    return auc_by_group(with_overall_group(scored, "campaign_id"), "redemption_status", "score",
                        ["campaign_id"])


# Approximate reach and quantiles

def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lines and approximate distinct buyers per item."""
    return approx.approx_item_reach(read_tables(spark, folder).transactions)


def approx_category_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quantiles per category."""
    t = read_tables(spark, folder)
    return approx.approx_category_price_quantiles(t.transactions, t.items)


def approx_coupon_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers of any of a coupon's items."""
    t = read_tables(spark, folder)
    return approx.approx_coupon_reach(t.coupon_items, t.transactions)


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per day and category."""
    t = read_tables(spark, folder)
    return approx.approx_daily_active_customers(type_transactions(t.transactions), t.items)


# Redemption models


def campaign_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the later half of past campaigns by models that learnt from the earlier half."""
    return backtest.campaign_backtest(spark, folder)


# Streams

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = work_path(spark, "streams", name, unique=True)
    return f"{run}/out", f"{run}/checkpoint"


def streaming_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the purchase lines into a per-customer history table and return the table."""
    t = read_tables(spark, folder)
    out, checkpoint = _stream_run(spark, "customer_history")
    stream_jobs.run_until_caught_up(stream_jobs.start_customer_history(
        spark, f"{folder.rstrip('/')}/customer_transactions.parquet", t.items, out, checkpoint))
    return stream_jobs.read_customer_history(spark, out)


def streaming_month_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the purchase lines into per (customer, month) counts and return the table."""
    out, checkpoint = _stream_run(spark, "month_discounts")
    stream_jobs.run_until_caught_up(stream_jobs.start_month_discounts(
        spark, f"{folder.rstrip('/')}/customer_transactions.parquet", out, checkpoint))
    return stream_jobs.read_month_discounts(spark, out)


def streaming_daily_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the purchase lines into daily item totals and return the table."""
    out, checkpoint = _stream_run(spark, "daily_item_sales")
    stream_jobs.run_until_caught_up(stream_jobs.start_daily_item_sales(
        spark, f"{folder.rstrip('/')}/customer_transactions.parquet", out, checkpoint))
    return stream_jobs.read_daily_item_sales(spark, out)


# Result statements in DuckDB SQL over the raw tables, registered under their names.
# They state each job's result in the plain offer-by-item form, independently of
# the per-coupon rewrites above, and serve as checks of the jobs.

def _dmy_sql(col: str) -> str:
    pat = r"'^(\d{1,2})/(\d{1,2})/(\d{2})$'"

    def part(i: int) -> str:
        return f"CAST(regexp_extract({col}, {pat}, {i}) AS INTEGER)"

    year = f"({part(3)} + CASE WHEN {part(3)} >= 69 THEN 1900 ELSE 2000 END)"
    return (f"CASE WHEN regexp_full_match({col}, {pat}) "
            f"THEN try(make_date({year}, {part(2)}, {part(1)})) END")


_CAMP = f"""camp AS (
  SELECT campaign_id, campaign_type, {_dmy_sql('start_date')} AS start_date,
         {_dmy_sql('end_date')} AS end_date
  FROM campaign_data)"""

_TX = r"""tx AS (
  SELECT CASE WHEN regexp_full_match(date, '^\d{4}-\d{1,2}-\d{1,2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
         date AS date_text, customer_id, item_id, quantity, selling_price, other_discount,
         coupon_discount
  FROM customer_transactions)"""

_OFFERS = """offers AS (
  SELECT id, true AS is_train, campaign_id, coupon_id, customer_id, redemption_status FROM train_offers
  UNION ALL
  SELECT id, false, campaign_id, coupon_id, customer_id, CAST(NULL AS INTEGER) FROM test_offers)"""

_ISTATS = """istats AS (
  SELECT item_id, count(*) AS n_lines,
         CASE WHEN count(selling_price) = count(*) THEN avg(selling_price) END AS item_price,
         CASE WHEN count(coupon_discount) = count(*) THEN avg(coupon_discount) END AS item_disc
  FROM customer_transactions GROUP BY item_id)"""

_ATTR = """lines AS (
  SELECT t.*, i.brand, i.brand_type, i.category
  FROM customer_transactions t LEFT JOIN item_data i USING (item_id)),
catm AS (
  SELECT category, CASE WHEN count(selling_price) = count(*) THEN avg(selling_price) END AS cat_price,
         CASE WHEN count(coupon_discount) = count(*) THEN avg(coupon_discount) END AS cat_disc
  FROM lines GROUP BY category),
brandm AS (
  SELECT brand, CASE WHEN count(selling_price) = count(*) THEN avg(selling_price) END AS brand_price,
         CASE WHEN count(coupon_discount) = count(*) THEN avg(coupon_discount) END AS brand_disc
  FROM lines GROUP BY brand),
sold AS (SELECT DISTINCT item_id, brand, brand_type, category FROM lines),
attr AS (
  SELECT s.item_id, s.brand, s.brand_type, s.category, c.cat_price, c.cat_disc, b.brand_price, b.brand_disc
  FROM sold s LEFT JOIN catm c ON s.category IS NOT DISTINCT FROM c.category
  LEFT JOIN brandm b ON s.brand IS NOT DISTINCT FROM b.brand)"""

_COMMON = """csets AS (SELECT coupon_id, list(DISTINCT item_id) AS item_list FROM coupon_item_mapping GROUP BY 1),
bsets AS (SELECT customer_id, list(DISTINCT item_id) AS item_transacted FROM customer_transactions GROUP BY 1),
common AS (
  SELECT o.id, o.coupon_id, o.customer_id,
         list_sort(list_intersect(coalesce(c.item_list, []), coalesce(b.item_transacted, []))) AS common_item
  FROM offers o LEFT JOIN csets c USING (coupon_id) LEFT JOIN bsets b USING (customer_id))"""

TYPED_CAMPAIGNS_SQL = f"""WITH {_CAMP}
SELECT campaign_id, campaign_type, start_date, end_date, CAST(month(end_date) AS INTEGER) AS end_month
FROM camp"""

TYPED_TRANSACTIONS_SQL = f"""WITH {_TX}
SELECT day AS date, CAST(month(day) AS INTEGER) AS month, customer_id, item_id, quantity, selling_price,
       other_discount, coupon_discount
FROM tx"""

TRANSACTION_QUARANTINE_SQL = f"""WITH {_TX}
SELECT day AS date, customer_id, item_id, quantity, selling_price, other_discount, coupon_discount,
       CASE WHEN day IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       CASE WHEN day IS NULL THEN 'bad_date' END AS reason
FROM tx"""

INPUT_VALIDATION_REPORT_SQL = f"""WITH {_TX}, {_CAMP},
offer_flags AS (
  SELECT 'train_offers' AS table_name, o.* FROM train_offers o
  UNION ALL SELECT 'test_offers', o.*, NULL FROM test_offers o),
checks AS (
  SELECT 'customer_transactions' AS table_name, 'bad_date' AS "check", count(*) FILTER (WHERE day IS NULL) AS n FROM tx
  UNION ALL SELECT 'customer_transactions', 'null_discount',
    count(*) FILTER (WHERE coupon_discount IS NULL OR other_discount IS NULL) FROM customer_transactions
  UNION ALL SELECT 'customer_transactions', 'unknown_item',
    count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM item_data)) FROM customer_transactions
  UNION ALL SELECT 'customer_transactions', 'repeat_row',
    (SELECT count(*) FROM customer_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions))
  UNION ALL SELECT 'coupon_item_mapping', 'repeat_row',
    (SELECT count(*) FROM coupon_item_mapping) - (SELECT count(*) FROM (SELECT DISTINCT * FROM coupon_item_mapping))
  UNION ALL SELECT 'coupon_item_mapping', 'unknown_item',
    count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM item_data)) FROM coupon_item_mapping
  UNION ALL SELECT 'item_data', 'missing_category',
    count(*) FILTER (WHERE category IS NULL OR trim(category) = '') FROM item_data
  UNION ALL SELECT 'campaign_data', 'bad_date',
    count(*) FILTER (WHERE start_date IS NULL OR end_date IS NULL) FROM camp
  UNION ALL SELECT table_name, 'unknown_campaign',
    count(*) FILTER (WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_data)) FROM offer_flags GROUP BY 1
  UNION ALL SELECT table_name, 'unmapped_coupon',
    count(*) FILTER (WHERE coupon_id NOT IN (SELECT coupon_id FROM coupon_item_mapping)) FROM offer_flags GROUP BY 1
  UNION ALL SELECT table_name, 'no_demographics',
    count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_demographics))
    FROM offer_flags GROUP BY 1
  UNION ALL SELECT table_name, 'no_purchases',
    count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_transactions))
    FROM offer_flags GROUP BY 1)
SELECT table_name, "check", CAST(n AS BIGINT) AS n_rows FROM checks"""

OFFER_ENRICHMENT_SQL = f"""WITH {_OFFERS}, {_CAMP}
SELECT o.id, o.is_train, o.campaign_id, o.coupon_id, o.customer_id, o.redemption_status,
       c.campaign_type, c.start_date, c.end_date, d.age_range, d.marital_status, d.rented, d.family_size,
       d.no_of_children, d.income_bracket
FROM offers o LEFT JOIN camp c USING (campaign_id) LEFT JOIN customer_demographics d USING (customer_id)"""

TRANSACTION_ENRICHMENT_SQL = f"""WITH {_TX}
SELECT t.day AS date, t.customer_id, t.item_id, t.quantity, t.selling_price, t.other_discount,
       t.coupon_discount, i.brand, i.brand_type, i.category
FROM tx t LEFT JOIN item_data i USING (item_id)"""

ITEM_ATTRIBUTE_VARIANTS_SQL = """SELECT DISTINCT t.item_id, i.brand, i.brand_type, i.category
FROM customer_transactions t LEFT JOIN item_data i USING (item_id)"""

DISCOUNTED_LINES_SQL = """SELECT date, customer_id, item_id, quantity, selling_price, other_discount, coupon_discount,
       CAST(coupon_discount < 0 AS INTEGER) AS coupon_used
FROM customer_transactions"""

COUPON_ITEM_SETS_SQL = """SELECT coupon_id, list_sort(list(DISTINCT item_id)) AS item_list,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM coupon_item_mapping GROUP BY coupon_id"""

CUSTOMER_ITEM_SETS_SQL = """SELECT customer_id, list_sort(list(DISTINCT item_id)) AS item_transacted,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM customer_transactions GROUP BY customer_id"""

OFFER_ITEM_SETS_SQL = f"""WITH {_OFFERS},
csets AS (SELECT coupon_id, list_sort(list(DISTINCT item_id)) AS item_list FROM coupon_item_mapping GROUP BY 1),
bsets AS (SELECT customer_id, list_sort(list(DISTINCT item_id)) AS item_transacted
          FROM customer_transactions GROUP BY 1)
SELECT o.id, o.coupon_id, o.customer_id, coalesce(c.item_list, CAST([] AS BIGINT[])) AS item_list,
       coalesce(b.item_transacted, CAST([] AS BIGINT[])) AS item_transacted
FROM offers o LEFT JOIN csets c USING (coupon_id) LEFT JOIN bsets b USING (customer_id)"""

OFFER_COMMON_ITEMS_SQL = f"""WITH {_OFFERS}, {_COMMON}
SELECT id, CAST(common_item AS BIGINT[]) AS common_item, CAST(len(common_item) AS BIGINT) AS n_common
FROM common"""

OFFER_COMMON_ITEM_ROWS_SQL = f"""WITH {_OFFERS}, {_COMMON}
SELECT id, CAST(unnest(common_item) AS BIGINT) AS item_id FROM common"""

COUPON_ITEM_COUNT_SQL = f"""WITH {_OFFERS}
SELECT o.id, CAST((SELECT count(DISTINCT m.item_id) FROM coupon_item_mapping m
                   WHERE m.coupon_id = o.coupon_id) AS BIGINT) AS count_item
FROM offers o"""

OFFER_COUPON_ITEM_ROWS_SQL = f"""WITH {_OFFERS}
SELECT o.id, o.coupon_id, o.customer_id, m.item_id
FROM offers o JOIN coupon_item_mapping m USING (coupon_id)"""

ITEM_STATS_SQL = f"""WITH {_ISTATS} SELECT item_id, n_lines, item_price, item_disc FROM istats"""

COUPON_PRICE_PROFILE_SQL = f"""WITH {_ISTATS}
SELECT m.coupon_id,
       CASE WHEN count(s.item_price) = count(*) THEN avg(s.item_price) END AS avg_price,
       CASE WHEN count(s.item_disc) = count(*) THEN avg(s.item_disc) END AS avg_disc
FROM coupon_item_mapping m LEFT JOIN istats s USING (item_id)
GROUP BY m.coupon_id"""

COMMON_ITEM_PROFILE_SQL = f"""WITH {_OFFERS}, {_COMMON}, {_ISTATS},
rows AS (SELECT id, unnest(common_item) AS item_id FROM common),
per AS (
  SELECT r.id, CASE WHEN count(s.item_price) = count(*) THEN avg(s.item_price) END AS avg_price_common,
         CASE WHEN count(s.item_disc) = count(*) THEN avg(s.item_disc) END AS avg_disc_common
  FROM rows r LEFT JOIN istats s USING (item_id) GROUP BY r.id)
SELECT o.id, p.avg_price_common, p.avg_disc_common FROM offers o LEFT JOIN per p USING (id)"""

OWN_COMMON_ITEM_PROFILE_SQL = f"""WITH {_OFFERS},
cm AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping),
per AS (
  SELECT o.id, count(*) AS n,
         CASE WHEN count(t.selling_price) = count(*) THEN avg(t.selling_price) END AS p,
         CASE WHEN count(t.coupon_discount) = count(*) THEN avg(t.coupon_discount) END AS d
  FROM offers o JOIN cm USING (coupon_id)
  JOIN customer_transactions t ON t.customer_id = o.customer_id AND t.item_id = cm.item_id
  GROUP BY o.id)
SELECT o.id, CAST(coalesce(per.n, 0) AS BIGINT) AS own_lines, per.p AS own_price_common,
       per.d AS own_disc_common
FROM offers o LEFT JOIN per USING (id)"""

CATEGORY_STATS_SQL = f"""WITH {_ATTR} SELECT item_id, category, cat_price, cat_disc FROM attr"""

BRAND_STATS_SQL = f"""WITH {_ATTR} SELECT item_id, brand, brand_price, brand_disc FROM attr"""

COUPON_ATTRIBUTE_PROFILE_SQL = f"""WITH {_ATTR}
SELECT m.coupon_id,
       CASE WHEN count(a.cat_price) = count(*) THEN avg(a.cat_price) END AS cat_price_coupon,
       CASE WHEN count(a.cat_disc) = count(*) THEN avg(a.cat_disc) END AS cat_disc_coupon,
       CASE WHEN count(a.brand_price) = count(*) THEN avg(a.brand_price) END AS brand_price_coupon,
       CASE WHEN count(a.brand_disc) = count(*) THEN avg(a.brand_disc) END AS brand_disc_coupon
FROM coupon_item_mapping m LEFT JOIN attr a USING (item_id)
GROUP BY m.coupon_id"""

CUSTOMER_OFFER_PROFILE_SQL = f"""WITH {_OFFERS}, {_ATTR},
pairs AS (
  SELECT o.customer_id, a.cat_price, a.cat_disc, a.brand_price, a.brand_disc
  FROM offers o JOIN coupon_item_mapping m USING (coupon_id) LEFT JOIN attr a USING (item_id)),
per AS (
  SELECT customer_id,
         CASE WHEN count(cat_price) = count(*) THEN avg(cat_price) END AS cat_price_custom,
         CASE WHEN count(cat_disc) = count(*) THEN avg(cat_disc) END AS cat_disc_custom,
         CASE WHEN count(brand_price) = count(*) THEN avg(brand_price) END AS brand_price_custom,
         CASE WHEN count(brand_disc) = count(*) THEN avg(brand_disc) END AS brand_disc_custom
  FROM pairs GROUP BY customer_id)
SELECT c.customer_id, per.cat_price_custom, per.cat_disc_custom, per.brand_price_custom, per.brand_disc_custom
FROM (SELECT DISTINCT customer_id FROM offers) c LEFT JOIN per USING (customer_id)"""

BRAND_TYPE_COUNTS_SQL = f"""WITH {_ATTR}
SELECT m.coupon_id,
       CASE WHEN count(a.brand_type) = count(*) THEN count(*) FILTER (WHERE a.brand_type = 'Local') END
         AS local_type_count,
       CASE WHEN count(a.brand_type) = count(*) THEN count(*) FILTER (WHERE a.brand_type = 'Established') END
         AS estab_type_count
FROM (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping) m LEFT JOIN attr a USING (item_id)
GROUP BY m.coupon_id"""

_HISTORY = """history AS (
  SELECT customer_id,
         CASE WHEN count(selling_price) = count(*) THEN avg(selling_price) END AS past_price,
         CASE WHEN count(coupon_discount) = count(*) THEN avg(coupon_discount) END AS past_disc,
         CASE WHEN count(quantity) = count(*) THEN avg(quantity) END AS past_quant,
         CASE WHEN count(other_discount) = count(*) THEN avg(other_discount) END AS past_odisc,
         CAST(count(DISTINCT brand) + max(CAST(brand IS NULL AS INTEGER)) AS BIGINT) AS past_brand
  FROM lines GROUP BY customer_id),
per_brand AS (
  SELECT customer_id, brand, count(*) AS n_lines,
         CASE WHEN count(coupon_discount) = count(*) THEN avg(coupon_discount) END AS brand_disc
  FROM lines GROUP BY customer_id, brand),
dpb AS (
  SELECT customer_id, CASE WHEN count(brand_disc) = count(*) THEN avg(brand_disc) END AS past_discperbrand
  FROM per_brand GROUP BY customer_id),
discount_count AS (
  SELECT customer_id, CASE WHEN count(coupon_discount) = count(*)
                           THEN count(*) FILTER (WHERE coupon_discount < 0) END AS disc_count_custom
  FROM customer_transactions GROUP BY customer_id)"""

CUSTOMER_HISTORY_SQL = f"""WITH {_ATTR}, {_HISTORY}
SELECT h.customer_id, h.past_price, h.past_disc, h.past_quant, h.past_odisc, h.past_brand, d.past_discperbrand
FROM history h JOIN dpb d USING (customer_id)"""

CUSTOMER_BRAND_DISCOUNT_SQL = f"""WITH {_ATTR}, {_HISTORY}
SELECT customer_id, brand, CAST(n_lines AS BIGINT) AS n_lines, brand_disc FROM per_brand"""

CUSTOMER_DISCOUNT_COUNT_SQL = f"""WITH {_ATTR}, {_HISTORY}
SELECT customer_id, CAST(disc_count_custom AS BIGINT) AS disc_count_custom FROM discount_count"""

_MONTHS = """months AS (
  SELECT customer_id, CAST(month(day) AS INTEGER) AS month, count(*) AS n_lines,
         CASE WHEN count(coupon_discount) = count(*) THEN count(*) FILTER (WHERE coupon_discount < 0) END
           AS disc_lines
  FROM tx GROUP BY 1, 2)"""

CUSTOMER_MONTH_DISCOUNTS_SQL = f"""WITH {_TX}, {_MONTHS}
SELECT customer_id, month, CAST(n_lines AS BIGINT) AS n_lines, CAST(disc_lines AS BIGINT) AS disc_lines
FROM months"""

MONTHLY_DISCOUNT_COUNT_SQL = f"""WITH {_TX}, {_MONTHS}, {_OFFERS}, {_CAMP}
SELECT o.id, o.customer_id, CAST(month(c.end_date) AS INTEGER) AS end_month,
       CAST(m.disc_lines AS BIGINT) AS disc_count_month
FROM offers o LEFT JOIN camp c USING (campaign_id)
LEFT JOIN months m ON m.customer_id = o.customer_id AND m.month IS NOT DISTINCT FROM month(c.end_date)"""

PRE_CAMPAIGN_HISTORY_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
per AS (
  SELECT o.id, count(*) AS n,
         CASE WHEN count(t.selling_price) = count(*) THEN avg(t.selling_price) END AS past_price,
         CASE WHEN count(t.coupon_discount) = count(*) THEN avg(t.coupon_discount) END AS past_disc,
         CASE WHEN count(t.quantity) = count(*) THEN avg(t.quantity) END AS past_quant,
         CASE WHEN count(t.other_discount) = count(*) THEN avg(t.other_discount) END AS past_odisc,
         CASE WHEN count(t.coupon_discount) = count(*)
              THEN count(*) FILTER (WHERE t.coupon_discount < 0) END AS disc_lines
  FROM offers o JOIN camp c USING (campaign_id)
  JOIN tx t ON t.customer_id = o.customer_id AND t.day < c.start_date
  GROUP BY o.id)
SELECT o.id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_lines, p.past_price, p.past_disc, p.past_quant,
       p.past_odisc, CAST(CASE WHEN p.n IS NULL THEN 0 ELSE p.disc_lines END AS BIGINT) AS disc_lines
FROM offers o LEFT JOIN per p USING (id)"""

CAMPAIGN_WINDOW_PURCHASES_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
cm AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping),
per AS (
  SELECT o.id, count(*) AS n, count(*) FILTER (WHERE t.coupon_discount < 0) AS dl, sum(t.quantity) AS q
  FROM offers o JOIN camp c USING (campaign_id) JOIN cm USING (coupon_id)
  JOIN tx t ON t.customer_id = o.customer_id AND t.item_id = cm.item_id
   AND t.day BETWEEN c.start_date AND c.end_date
  GROUP BY o.id)
SELECT o.id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(p.dl, 0) AS BIGINT) AS disc_lines,
       CAST(coalesce(p.q, 0) AS BIGINT) AS quantity
FROM offers o LEFT JOIN per p USING (id)"""

_ENRICHED = """enriched AS (
  SELECT o.*, c.campaign_type, c.end_date, d.age_range, d.marital_status, d.rented, d.family_size,
         d.no_of_children, d.income_bracket
  FROM offers o LEFT JOIN camp c USING (campaign_id) LEFT JOIN customer_demographics d USING (customer_id))"""

_FREQ_COLS = ["campaign_id", "coupon_id", "customer_id", "campaign_type", "age_range", "marital_status",
              "rented", "family_size", "no_of_children"]

FREQUENCY_ENCODE_OFFERS_SQL = f"""WITH {_OFFERS}, {_CAMP}, {_ENRICHED}
SELECT id, {', '.join(f'count(*) OVER (PARTITION BY {c}) AS {c}' for c in _FREQ_COLS)}
FROM enriched"""

LABEL_ENCODE_OFFERS_SQL = f"""WITH {_OFFERS}, {_CAMP}, {_ENRICHED}
SELECT id, {', '.join(
    f'CAST(CASE WHEN {c} IS NOT NULL THEN dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) END'
    f' AS INTEGER) AS {c}' for c in _FREQ_COLS)}
FROM enriched"""


def _feature_table_sql(as_written: bool) -> str:
    cpn = "fr.coupon_freq" if as_written else "e.coupon_id"
    cst = "fr.customer_freq" if as_written else "e.customer_id"
    return f"""WITH {_OFFERS}, {_CAMP}, {_TX}, {_ISTATS}, {_ATTR}, {_HISTORY}, {_MONTHS}, {_ENRICHED}, {_COMMON},
fr AS (
  SELECT id, {', '.join(f'count(*) OVER (PARTITION BY {c}) AS f_{c}' for c in _FREQ_COLS)},
         count(*) OVER (PARTITION BY coupon_id) AS coupon_freq,
         count(*) OVER (PARTITION BY customer_id) AS customer_freq
  FROM enriched),
price AS (
  SELECT m.coupon_id,
         CASE WHEN count(s.item_price) = count(*) THEN avg(s.item_price) END AS avg_price,
         CASE WHEN count(s.item_disc) = count(*) THEN avg(s.item_disc) END AS avg_disc
  FROM coupon_item_mapping m LEFT JOIN istats s USING (item_id) GROUP BY m.coupon_id),
cattr AS (
  SELECT m.coupon_id,
         CASE WHEN count(a.cat_price) = count(*) THEN avg(a.cat_price) END AS cat_price_coupon,
         CASE WHEN count(a.cat_disc) = count(*) THEN avg(a.cat_disc) END AS cat_disc_coupon,
         CASE WHEN count(a.brand_price) = count(*) THEN avg(a.brand_price) END AS brand_price_coupon,
         CASE WHEN count(a.brand_disc) = count(*) THEN avg(a.brand_disc) END AS brand_disc_coupon
  FROM coupon_item_mapping m LEFT JOIN attr a USING (item_id) GROUP BY m.coupon_id),
btype AS (
  SELECT m.coupon_id, count(*) AS count_item,
         CASE WHEN count(a.brand_type) = count(*) THEN count(*) FILTER (WHERE a.brand_type = 'Local') END
           AS local_type_count,
         CASE WHEN count(a.brand_type) = count(*) THEN count(*) FILTER (WHERE a.brand_type = 'Established') END
           AS estab_type_count
  FROM (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping) m LEFT JOIN attr a USING (item_id)
  GROUP BY m.coupon_id),
crow AS (SELECT id, unnest(common_item) AS item_id FROM common),
cprof AS (
  SELECT r.id, CASE WHEN count(s.item_price) = count(*) THEN avg(s.item_price) END AS avg_price_common,
         CASE WHEN count(s.item_disc) = count(*) THEN avg(s.item_disc) END AS avg_disc_common
  FROM crow r LEFT JOIN istats s USING (item_id) GROUP BY r.id),
keyed AS (SELECT e.id, {cpn} AS ckey, {cst} AS ukey FROM enriched e JOIN fr USING (id)),
custom AS (
  SELECT k.ukey,
         CASE WHEN count(a.cat_price) = count(*) THEN avg(a.cat_price) END AS cat_price_custom,
         CASE WHEN count(a.cat_disc) = count(*) THEN avg(a.cat_disc) END AS cat_disc_custom,
         CASE WHEN count(a.brand_price) = count(*) THEN avg(a.brand_price) END AS brand_price_custom,
         CASE WHEN count(a.brand_disc) = count(*) THEN avg(a.brand_disc) END AS brand_disc_custom
  FROM keyed k JOIN coupon_item_mapping m ON m.coupon_id = k.ckey LEFT JOIN attr a USING (item_id)
  GROUP BY k.ukey)
SELECT e.id, e.is_train, e.redemption_status,
       {', '.join(f'fr.f_{c} AS {c}' for c in _FREQ_COLS)},
       e.income_bracket, p.avg_price, p.avg_disc, cp.avg_price_common, cp.avg_disc_common,
       CAST(coalesce(bt.count_item, 0) AS BIGINT) AS count_item,
       h.past_price, h.past_disc, h.past_quant, h.past_odisc, h.past_brand, dpb.past_discperbrand,
       cu.cat_price_custom, cu.cat_disc_custom, cu.brand_price_custom, cu.brand_disc_custom,
       ca.cat_price_coupon, ca.cat_disc_coupon, ca.brand_price_coupon, ca.brand_disc_coupon,
       CAST(bt.local_type_count AS BIGINT) AS local_type_count,
       CAST(bt.estab_type_count AS BIGINT) AS estab_type_count,
       CAST(dc.disc_count_custom AS BIGINT) AS disc_count_custom,
       CAST(mo.disc_lines AS BIGINT) AS disc_count_month
FROM enriched e JOIN fr USING (id) JOIN keyed k USING (id)
LEFT JOIN price p ON p.coupon_id = e.coupon_id
LEFT JOIN btype bt ON bt.coupon_id = e.coupon_id
LEFT JOIN cprof cp ON cp.id = e.id
LEFT JOIN history h ON h.customer_id = e.customer_id
LEFT JOIN dpb ON dpb.customer_id = e.customer_id
LEFT JOIN custom cu ON cu.ukey = k.ukey
LEFT JOIN cattr ca ON ca.coupon_id = k.ckey
LEFT JOIN discount_count dc ON dc.customer_id = k.ukey
LEFT JOIN months mo ON mo.customer_id = k.ukey AND mo.month IS NOT DISTINCT FROM month(e.end_date)"""


COUPON_FEATURE_TABLE_SQL = _feature_table_sql(as_written=False)
COUPON_FEATURE_TABLE_AS_WRITTEN_SQL = _feature_table_sql(as_written=True)

_FEATURE_NAMES = ["campaign_id", "coupon_id", "customer_id", "campaign_type", "age_range", "marital_status",
                  "rented", "family_size", "no_of_children", "income_bracket", "avg_price", "avg_disc",
                  "avg_price_common", "avg_disc_common", "count_item", "past_price", "past_disc", "past_quant",
                  "past_odisc", "past_brand", "past_discperbrand", "cat_price_custom", "cat_disc_custom",
                  "brand_price_custom", "brand_disc_custom", "cat_price_coupon", "cat_disc_coupon",
                  "brand_price_coupon", "brand_disc_coupon", "local_type_count", "estab_type_count",
                  "disc_count_custom", "disc_count_month"]

TRAIN_TEST_SPLIT_SQL = f"""WITH ft AS ({COUPON_FEATURE_TABLE_SQL})
SELECT id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS part, redemption_status,
       CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in _FEATURE_NAMES)} AS INTEGER) AS n_null_features
FROM ft"""

FEATURE_NULL_PROFILE_SQL = f"""WITH ft AS ({COUPON_FEATURE_TABLE_SQL}),
long AS (SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS part,
                unnest([{', '.join(repr(c) for c in _FEATURE_NAMES)}]) AS feature,
                unnest([{', '.join(f'CAST({c} AS DOUBLE)' for c in _FEATURE_NAMES)}]) AS value FROM ft)
SELECT feature, part, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS share
FROM long GROUP BY feature, part"""

OFFER_FEATURE_DRIFT_SQL = f"""WITH ft AS ({COUPON_FEATURE_TABLE_SQL}),
long AS (SELECT is_train, unnest([{', '.join(repr(c) for c in _FEATURE_NAMES)}]) AS feature,
                unnest([{', '.join(f'CAST({c} AS DOUBLE)' for c in _FEATURE_NAMES)}]) AS value FROM ft),
s AS (
  SELECT feature,
         count(value) FILTER (WHERE is_train) AS n_train, count(value) FILTER (WHERE NOT is_train) AS n_test,
         avg(value) FILTER (WHERE is_train) AS mean_train, avg(value) FILTER (WHERE NOT is_train) AS mean_test,
         stddev_pop(value) FILTER (WHERE is_train) AS sd_train,
         stddev_pop(value) FILTER (WHERE NOT is_train) AS sd_test
  FROM long GROUP BY feature)
SELECT feature, n_train, n_test, mean_train, mean_test, sd_train, sd_test, mean_test - mean_train AS diff FROM s"""

CAMPAIGN_REDEMPTION_RATES_SQL = f"""WITH {_CAMP}
SELECT o.campaign_id, c.campaign_type, c.start_date, c.end_date, count(*) AS n_offers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed,
       count(*) FILTER (WHERE o.redemption_status = 1) / count(*) AS rate
FROM train_offers o LEFT JOIN camp c USING (campaign_id)
GROUP BY o.campaign_id, c.campaign_type, c.start_date, c.end_date"""

DAILY_CATEGORY_SALES_SQL = f"""WITH {_TX}
SELECT t.day, i.category, count(*) AS n_lines, count(DISTINCT t.customer_id) AS n_customers,
       sum(t.selling_price) AS sales,
       CASE WHEN count(t.coupon_discount) = count(*) THEN sum(t.coupon_discount) END AS coupon_discount
FROM tx t LEFT JOIN item_data i USING (item_id)
WHERE t.day IS NOT NULL
GROUP BY t.day, i.category"""

CUSTOMER_REDEMPTION_HISTORY_SQL = f"""WITH {_OFFERS}
SELECT customer_id, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test,
       count(DISTINCT campaign_id) AS n_campaigns, count(DISTINCT coupon_id) AS n_coupons,
       count(*) FILTER (WHERE redemption_status = 1) AS n_redeemed,
       CASE WHEN count(*) FILTER (WHERE is_train) > 0
            THEN count(*) FILTER (WHERE redemption_status = 1) / count(*) FILTER (WHERE is_train) END AS rate
FROM offers GROUP BY customer_id"""

REDEMPTION_BY_COMMON_ITEMS_SQL = f"""WITH {_OFFERS}, {_COMMON}
SELECT CAST(least(len(c.common_item), 10) AS INTEGER) AS bucket, count(*) AS n_offers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed,
       count(*) FILTER (WHERE o.redemption_status = 1) / count(*) AS rate
FROM offers o JOIN common c USING (id)
WHERE o.is_train
GROUP BY 1"""

REDEMPTION_BY_SEGMENT_SQL = """SELECT d.age_range, d.income_bracket, count(*) AS n_offers,
       count(DISTINCT o.customer_id) AS n_customers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed,
       count(*) FILTER (WHERE o.redemption_status = 1) / count(*) AS rate
FROM train_offers o LEFT JOIN customer_demographics d USING (customer_id)
GROUP BY d.age_range, d.income_bracket"""

REPEAT_OFFER_PAIRS_SQL = f"""WITH {_OFFERS}
SELECT coupon_id, customer_id, count(*) AS n_offers, count(DISTINCT campaign_id) AS n_campaigns,
       count(*) FILTER (WHERE NOT is_train) AS n_test, count(*) FILTER (WHERE redemption_status = 1) AS n_redeemed
FROM offers GROUP BY coupon_id, customer_id HAVING count(*) >= 2"""

MONTHLY_CUSTOMER_SPEND_SQL = f"""WITH {_TX}
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS year_month, count(*) AS n_lines,
       count(DISTINCT item_id) AS n_items, sum(selling_price) AS spend,
       CASE WHEN count(coupon_discount) = count(*) THEN sum(coupon_discount) END AS coupon_discount,
       CASE WHEN count(other_discount) = count(*) THEN sum(other_discount) END AS other_discount
FROM tx WHERE day IS NOT NULL
GROUP BY customer_id, date_trunc('month', day)"""

TOP_COUPON_ITEMS_SQL = """WITH cm AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping),
n AS (SELECT item_id, count(*) AS n_lines FROM customer_transactions GROUP BY item_id),
r AS (
  SELECT cm.coupon_id, cm.item_id, coalesce(n.n_lines, 0) AS n_lines,
         row_number() OVER (PARTITION BY cm.coupon_id ORDER BY coalesce(n.n_lines, 0) DESC, cm.item_id) AS rank
  FROM cm LEFT JOIN n USING (item_id))
SELECT coupon_id, CAST(rank AS INTEGER) AS rank, item_id, CAST(n_lines AS BIGINT) AS n_lines
FROM r WHERE rank <= 5"""

COUPON_REACH_SQL = """WITH cm AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping)
SELECT cm.coupon_id, count(DISTINCT cm.item_id) AS n_items, count(DISTINCT t.item_id) AS n_sold_items,
       count(DISTINCT t.customer_id) AS n_buyers, count(t.item_id) AS n_lines
FROM cm LEFT JOIN customer_transactions t USING (item_id)
GROUP BY cm.coupon_id"""

DISCOUNT_SIGNAL_AUC_SQL = """WITH dc AS (
  SELECT customer_id, CASE WHEN count(coupon_discount) = count(*)
                           THEN count(*) FILTER (WHERE coupon_discount < 0) END AS s
  FROM customer_transactions GROUP BY customer_id),
scored AS (
  SELECT o.campaign_id, o.redemption_status AS y,
         CASE WHEN dc.customer_id IS NULL THEN 0 ELSE dc.s END AS s
  FROM train_offers o LEFT JOIN dc USING (customer_id)),
kept AS (
  SELECT campaign_id, y, s FROM scored WHERE s IS NOT NULL
  UNION ALL SELECT NULL, y, s FROM scored WHERE s IS NOT NULL),
g AS (SELECT campaign_id, s, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n
      FROM kept GROUP BY campaign_id, s),
c AS (SELECT campaign_id, p, n,
             coalesce(sum(n) OVER (PARTITION BY campaign_id ORDER BY s
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT campaign_id, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY campaign_id"""

STREAMING_CUSTOMER_HISTORY_SQL = CUSTOMER_HISTORY_SQL

STREAMING_MONTH_DISCOUNTS_SQL = CUSTOMER_MONTH_DISCOUNTS_SQL

STREAMING_DAILY_ITEM_SALES_SQL = f"""WITH {_TX}
SELECT day, item_id, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS quantity, sum(selling_price) AS sales,
       CASE WHEN count(coupon_discount) = count(*) THEN sum(coupon_discount) END AS coupon_discount
FROM tx WHERE day IS NOT NULL
GROUP BY day, item_id"""

CUSTOMER_COUPON_AFFINITY_SQL = f"""WITH {_OFFERS},
keys AS (SELECT item_id, nullif(lower(trim(category)), '') AS cat_key FROM item_data),
lines AS (SELECT t.customer_id, k.cat_key FROM customer_transactions t LEFT JOIN keys k USING (item_id)),
ccat AS (SELECT DISTINCT m.coupon_id, k.cat_key FROM coupon_item_mapping m JOIN keys k USING (item_id)
         WHERE k.cat_key IS NOT NULL),
pairs AS (SELECT DISTINCT coupon_id, customer_id FROM offers),
matched AS (
  SELECT p.coupon_id, p.customer_id, count(*) AS n_category_lines, count(DISTINCT c.cat_key) AS n_shared
  FROM pairs p JOIN ccat c USING (coupon_id)
  JOIN lines l ON l.customer_id = p.customer_id AND l.cat_key = c.cat_key
  GROUP BY p.coupon_id, p.customer_id),
totals AS (SELECT customer_id, count(*) AS n_lines FROM lines GROUP BY customer_id),
ncat AS (SELECT coupon_id, count(*) AS n FROM ccat GROUP BY coupon_id)
SELECT o.id, o.is_train, o.campaign_id, o.coupon_id, o.customer_id,
       coalesce(ncat.n, 0) AS n_coupon_categories, coalesce(m.n_shared, 0) AS n_shared_categories,
       coalesce(t.n_lines, 0) AS n_lines, coalesce(m.n_category_lines, 0) AS n_category_lines,
       CASE WHEN coalesce(t.n_lines, 0) > 0 THEN coalesce(m.n_category_lines, 0) / t.n_lines END AS affinity
FROM offers o LEFT JOIN ncat USING (coupon_id) LEFT JOIN totals t USING (customer_id)
LEFT JOIN matched m USING (coupon_id, customer_id)"""

CAMPAIGN_LIFT_BY_TYPE_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
per_campaign AS (
  SELECT campaign_id, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test,
         count(*) FILTER (WHERE redemption_status = 1) AS n_redeemed
  FROM offers GROUP BY campaign_id),
targeted AS (SELECT DISTINCT campaign_id, customer_id FROM offers),
in_window AS (
  SELECT g.campaign_id, count(*) AS n_lines, count(*) FILTER (WHERE t.coupon_discount < 0) AS n_disc
  FROM targeted g JOIN camp c USING (campaign_id) JOIN tx t ON t.customer_id = g.customer_id
  WHERE t.day BETWEEN c.start_date AND c.end_date
  GROUP BY g.campaign_id),
campaigns AS (
  SELECT c.campaign_type, c.start_date, coalesce(p.n_train, 0) AS n_train, coalesce(p.n_test, 0) AS n_test,
         coalesce(p.n_redeemed, 0) AS n_redeemed, coalesce(w.n_lines, 0) AS n_lines,
         coalesce(w.n_disc, 0) AS n_disc
  FROM camp c FULL JOIN per_campaign p USING (campaign_id) LEFT JOIN in_window w USING (campaign_id))
SELECT campaign_type, date_trunc('month', start_date) AS campaign_month, count(*) AS n_campaigns,
       sum(n_train) AS n_train_offers, sum(n_test) AS n_test_offers, sum(n_redeemed) AS n_redeemed,
       CASE WHEN sum(n_train) > 0 THEN sum(n_redeemed) / sum(n_train) END AS redemption_rate,
       sum(n_lines) AS n_window_lines, sum(n_disc) AS n_discounted_lines,
       CASE WHEN sum(n_lines) > 0 THEN sum(n_disc) / sum(n_lines) END AS discounted_share
FROM campaigns GROUP BY campaign_type, date_trunc('month', start_date)"""

REDEMPTION_BY_AFFINITY_BAND_SQL = f"""WITH a AS ({CUSTOMER_COUPON_AFFINITY_SQL})
SELECT CASE WHEN a.affinity IS NOT NULL THEN CAST(least(floor(a.affinity * 10) + 1, 10) AS INTEGER) END AS band,
       count(*) AS n_offers,
       count(*) FILTER (WHERE o.redemption_status = 1) AS n_redeemed, avg(a.affinity) AS mean_affinity,
       count(*) FILTER (WHERE o.redemption_status = 1) / count(*) AS rate
FROM a JOIN train_offers o USING (id)
WHERE a.is_train
GROUP BY 1"""

AFFINITY_DRIFT_BY_CAMPAIGN_TYPE_SQL = f"""WITH a AS ({CUSTOMER_COUPON_AFFINITY_SQL})
SELECT c.campaign_type, CASE WHEN a.is_train THEN 'train' ELSE 'test' END AS part, count(*) AS n_offers,
       count(*) FILTER (WHERE a.affinity IS NULL) AS n_no_purchases, avg(a.affinity) AS mean_affinity,
       stddev_pop(a.affinity) AS sd_affinity
FROM a LEFT JOIN campaign_data c USING (campaign_id)
GROUP BY 1, 2"""

COUPON_DISCOUNT_TIMING_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
pairs AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping),
offered AS (SELECT DISTINCT coupon_id, campaign_id FROM offers),
disc AS (SELECT item_id, day FROM tx WHERE day IS NOT NULL AND coupon_discount < 0),
lines AS (
  SELECT p.coupon_id, count(*) AS n_discounted_lines,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM offered o JOIN camp c USING (campaign_id)
           WHERE o.coupon_id = p.coupon_id AND d.day BETWEEN c.start_date AND c.end_date)) AS n_in_campaign
  FROM pairs p JOIN disc d USING (item_id) GROUP BY p.coupon_id),
items AS (SELECT coupon_id, count(*) AS n_items FROM pairs GROUP BY coupon_id),
per_coupon AS (SELECT coupon_id, count(*) AS n_campaigns FROM offered GROUP BY coupon_id)
SELECT pc.coupon_id, pc.n_campaigns, coalesce(i.n_items, 0) AS n_items,
       coalesce(l.n_discounted_lines, 0) AS n_discounted_lines, coalesce(l.n_in_campaign, 0) AS n_in_campaign,
       CASE WHEN coalesce(l.n_discounted_lines, 0) > 0 THEN l.n_in_campaign / l.n_discounted_lines END
         AS share_in_campaign
FROM per_coupon pc LEFT JOIN items i USING (coupon_id) LEFT JOIN lines l USING (coupon_id)"""

ITEM_PAIR_ASSOCIATIONS_SQL = f"""WITH {_TX},
b AS (SELECT DISTINCT customer_id, day, item_id FROM tx WHERE day IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.item_id < y.item_id
  GROUP BY ALL HAVING count(*) >= 10)
SELECT item_a, item_b, n_baskets,
       n_baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_id, day FROM b))::DOUBLE / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b"""

COUPON_PURCHASE_UPLIFT_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
cm AS (SELECT DISTINCT coupon_id, item_id FROM coupon_item_mapping),
w AS (
  SELECT DISTINCT o.campaign_id, o.coupon_id, start_date, end_date, start_date - CAST(end_date - start_date + 1 AS INTEGER) AS before
  FROM offers o JOIN camp USING (campaign_id) WHERE start_date <= end_date),
hits AS (
  SELECT w.campaign_id, w.coupon_id, tx.day >= start_date AS during,
         EXISTS (SELECT 1 FROM offers o WHERE o.campaign_id = w.campaign_id AND o.coupon_id = w.coupon_id
                 AND o.customer_id = tx.customer_id) AS offered
  FROM w JOIN cm USING (coupon_id) JOIN tx ON tx.item_id = cm.item_id AND tx.day BETWEEN before AND end_date),
c AS (
  SELECT w.campaign_id, w.coupon_id, count(*) FILTER (WHERE offered AND NOT during) AS offered_before,
         count(*) FILTER (WHERE offered AND during) AS offered_during,
         count(*) FILTER (WHERE NOT offered AND NOT during) AS other_before,
         count(*) FILTER (WHERE NOT offered AND during) AS other_during
  FROM w LEFT JOIN hits USING (campaign_id, coupon_id) GROUP BY ALL)
SELECT *, CASE WHEN offered_before > 0 AND other_before > 0 AND other_during > 0
               THEN (offered_during / offered_before) / (other_during / other_before) END AS uplift FROM c"""

COUPON_OVERLAP_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
promoted AS (SELECT DISTINCT campaign_id, item_id FROM offers JOIN coupon_item_mapping USING (coupon_id)),
w AS (SELECT DISTINCT campaign_id, start_date, end_date FROM camp WHERE start_date <= end_date),
p AS (
  SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, greatest(a.start_date, b.start_date) AS first_day,
         least(a.end_date, b.end_date) AS last_day
  FROM w a JOIN w b ON a.campaign_id < b.campaign_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date),
s AS (
  SELECT p.*, x.item_id FROM p JOIN promoted x ON x.campaign_id = campaign_a
  JOIN promoted y ON y.campaign_id = campaign_b AND y.item_id = x.item_id)
SELECT campaign_a, campaign_b, (SELECT count(*) FROM s WHERE s.campaign_a = p.campaign_a AND s.campaign_b = p.campaign_b)
         AS shared_items,
       (SELECT count(*) FROM s JOIN tx ON tx.item_id = s.item_id AND tx.day BETWEEN s.first_day AND s.last_day
        WHERE tx.coupon_discount < 0 AND s.campaign_a = p.campaign_a AND s.campaign_b = p.campaign_b) AS disc_lines
FROM p"""

CAMPAIGN_DISCOUNT_COST_SQL = f"""WITH {_TX}, {_OFFERS}, {_CAMP},
lines AS (SELECT row_number() OVER () AS line, * FROM tx WHERE coupon_discount < 0),
by_campaign AS (
  SELECT DISTINCT line, camp.campaign_id FROM lines JOIN camp ON day BETWEEN start_date AND end_date
  JOIN offers ON offers.campaign_id = camp.campaign_id AND offers.customer_id = lines.customer_id
  JOIN coupon_item_mapping m ON m.coupon_id = offers.coupon_id AND m.item_id = lines.item_id),
parts AS (
  SELECT b.campaign_id, coupon_discount, coalesce(selling_price, 0) AS price,
         count(*) OVER (PARTITION BY line) AS k
  FROM lines LEFT JOIN by_campaign b USING (line))
SELECT c.campaign_id, count(k) AS n_lines, coalesce(sum(coupon_discount / k), 0.0) AS discount,
       coalesce(sum(price / k), 0.0) AS sales
FROM (SELECT DISTINCT campaign_id FROM campaign_data WHERE campaign_id IS NOT NULL UNION ALL SELECT NULL) c
LEFT JOIN parts ON parts.campaign_id IS NOT DISTINCT FROM c.campaign_id
GROUP BY c.campaign_id"""

SIMILAR_COUPON_REDEMPTION_SQL = """WITH
items AS (SELECT coupon_id, list(DISTINCT item_id) AS items FROM coupon_item_mapping GROUP BY coupon_id),
past AS (
  SELECT coupon_id AS past_id, count(*) AS offers, count(*) FILTER (redemption_status = 1) AS redeemed, any_value(items) AS items
  FROM train_offers JOIN items USING (coupon_id) GROUP BY coupon_id),
s AS (
  SELECT t.coupon_id, past_id, offers, redeemed,
         len(list_intersect(t.items, past.items)) / len(list_distinct(list_concat(t.items, past.items))) AS similarity
  FROM items t JOIN past ON list_has_any(t.items, past.items))
SELECT coupon_id, count(past_id) AS n_similar, first(past_id ORDER BY similarity DESC, past_id) AS closest_coupon_id,
       max(similarity) AS similarity, sum(similarity * redeemed) / sum(similarity * offers) AS expected_rate
FROM (SELECT DISTINCT coupon_id FROM test_offers) LEFT JOIN s USING (coupon_id)
GROUP BY coupon_id"""
