"""Typed views of the raw tables, load checks and the purchase-line quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.dates import parse_dmy_two_digit_year, parse_ymd
from offerlens.sources.tables import RawTables

TRANSACTION_VALUE_COLUMNS = ["customer_id", "item_id", "quantity", "selling_price",
                             "other_discount", "coupon_discount"]


def typed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with start and end typed as dates and the month the campaign ends."""
    end = parse_dmy_two_digit_year("end_date")
    return campaigns.select(
        "campaign_id", "campaign_type",
        parse_dmy_two_digit_year("start_date").alias("start_date"),
        end.alias("end_date"),
        F.month(end).alias("end_month"),
    )


def typed_transactions(transactions: DataFrame) -> DataFrame:
    """Every purchase line with its date typed (NULL when not a real day) and its month."""
    day = parse_ymd("date")
    return transactions.select(day.alias("date"), F.month(day).alias("month"),
                               *TRANSACTION_VALUE_COLUMNS)


def quarantine_split(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchase lines into loadable lines and lines whose date is not a real day.

    The quarantined frame keeps the raw date text, so the line can be repaired
    and reloaded later.
    """
    day = parse_ymd("date")
    flagged = transactions.withColumn("_day", day)
    loaded = flagged.filter(F.col("_day").isNotNull()).select(
        F.col("_day").alias("date"), *TRANSACTION_VALUE_COLUMNS)
    quarantined = flagged.filter(F.col("_day").isNull()).select(
        F.col("date").alias("date_text"), *TRANSACTION_VALUE_COLUMNS,
        F.lit("bad_date").alias("reason"))
    return loaded, quarantined


def load_with_quarantine(spark: SparkSession, transactions: DataFrame, out_dir: str) -> DataFrame:
    """Write the purchase table and the quarantine table below ``out_dir``.

    Returns both tables read back as one frame with ``status`` and ``reason``.
    Each table is written whole by one job, so a failed run leaves no partial
    table under its final name.
    """
    loaded, quarantined = quarantine_split(transactions)
    loaded.write.mode("errorifexists").parquet(f"{out_dir}/purchases")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    back_loaded = spark.read.parquet(f"{out_dir}/purchases").select(
        "date", *TRANSACTION_VALUE_COLUMNS,
        F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason"))
    back_quarantined = spark.read.parquet(f"{out_dir}/quarantine").select(
        parse_ymd("date_text").alias("date"), *TRANSACTION_VALUE_COLUMNS,
        F.lit("quarantined").alias("status"), F.col("reason"))
    return back_loaded.unionByName(back_quarantined)


def _checks(table: str, row: DataFrame, checks: list[str]) -> DataFrame:
    """Unpivot a one-row frame of check counts into (table_name, check, n_rows)."""
    return row.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows"))
                            for c in checks])).alias("c"),
    ).select("table_name", "c.check", F.coalesce("c.n_rows", F.lit(0)).alias("n_rows"))


def _repeat_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of identical rows, as a one-row frame."""
    return (df.groupBy(*df.columns).count()
            .agg(F.sum(F.col("count") - 1).alias("repeat_row")))


def _offer_checks(offers: DataFrame, tables: RawTables, buyers: DataFrame) -> DataFrame:
    campaigns = tables.campaigns.select("campaign_id", F.lit(True).alias("_campaign"))
    coupons = tables.coupon_items.select("coupon_id").distinct().withColumn("_mapped", F.lit(True))
    demo = tables.demographics.select("customer_id", F.lit(True).alias("_demo"))
    flagged = (offers.select("campaign_id", "coupon_id", "customer_id")
               .join(campaigns, "campaign_id", "left")
               .join(coupons, "coupon_id", "left")
               .join(demo, "customer_id", "left")
               .join(buyers, "customer_id", "left"))
    return flagged.agg(
        F.count_if(F.col("_campaign").isNull()).alias("unknown_campaign"),
        F.count_if(F.col("_mapped").isNull()).alias("unmapped_coupon"),
        F.count_if(F.col("_demo").isNull()).alias("no_demographics"),
        F.count_if(F.col("_buyer").isNull()).alias("no_purchases"),
    )


def _weighted_count(condition) -> F.Column:
    """Lines meeting ``condition`` in a frame of distinct lines with multiplicity ``_n``."""
    return F.sum(F.when(condition, F.col("_n")).otherwise(0))


def input_validation_report(tables: RawTables) -> DataFrame:
    """Count, per raw table and check, the rows that fail the check on load.

    The purchase lines are reduced once to distinct lines with their
    multiplicity (which the repeat check needs anyway), and every line check is
    computed from that one aggregation; only the buyer list, one column wide,
    takes its own narrow scan.
    """
    tx = tables.transactions
    known_items = tables.items.select("item_id", F.lit(True).alias("_known"))
    distinct_lines = tx.groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("_n"))
    tx_row = (distinct_lines.join(known_items, "item_id", "left")
              .agg(_weighted_count(parse_ymd("date").isNull()).alias("bad_date"),
                   _weighted_count(F.col("coupon_discount").isNull() | F.col("other_discount").isNull())
                   .alias("null_discount"),
                   _weighted_count(F.col("_known").isNull()).alias("unknown_item"),
                   F.sum(F.col("_n") - 1).alias("repeat_row")))
    # Buyers need one column only: a narrow scan with a map-side distinct is cheaper than
    # sharing the full-width aggregation above.
    buyers = tx.select("customer_id").distinct().withColumn("_buyer", F.lit(True))
    mapping = tables.coupon_items
    unknown_mapped = (mapping.join(known_items, "item_id", "left")
                      .agg(F.count_if(F.col("_known").isNull()).alias("unknown_item")))
    item_row = tables.items.agg(F.count_if(
        F.col("category").isNull() | (F.trim("category") == "")).alias("missing_category"))
    camp_row = tables.campaigns.agg(F.count_if(
        parse_dmy_two_digit_year("start_date").isNull()
        | parse_dmy_two_digit_year("end_date").isNull()).alias("bad_date"))
    offer_checks = ["unknown_campaign", "unmapped_coupon", "no_demographics", "no_purchases"]
    parts = [
        _checks("customer_transactions", tx_row,
                ["bad_date", "null_discount", "unknown_item", "repeat_row"]),
        _checks("coupon_item_mapping", _repeat_rows(mapping), ["repeat_row"]),
        _checks("coupon_item_mapping", unknown_mapped, ["unknown_item"]),
        _checks("item_data", item_row, ["missing_category"]),
        _checks("campaign_data", camp_row, ["bad_date"]),
        _checks("train_offers", _offer_checks(tables.train, tables, buyers), offer_checks),
        _checks("test_offers", _offer_checks(tables.test, tables, buyers), offer_checks),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
