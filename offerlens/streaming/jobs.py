"""Structured Streaming versions of the purchase-history jobs.

Purchase lines arrive as files.  Each job keeps exact running aggregates in
Spark's checkpointed state store, keyed by the output grain, and emits the
groups a micro-batch changed (update mode).  ``foreachBatch`` upserts them
into a keyed table (``streaming.upsert``) under the micro-batch's epoch, so a
restart replays at most the last uncommitted epoch and never counts a line
twice.  No watermark is set: a late line always updates its own group, as
the results must equal the batch jobs over the whole input.  State therefore
holds one row per output group, the size of the result table itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerlens.functions.aggregates import strict_mean_from_state
from offerlens.functions.dates import parse_ymd
from offerlens.plans.features import feature_inputs
from offerlens.plans.model import TrainedFolds, candidate_scores, mean_scores
from offerlens.schemas import TEST_OFFERS, TRANSACTIONS
from offerlens.sources.tables import RawTables
from offerlens.streaming.upsert import read_latest, write_epoch

#: Bytes of arriving files that one task reads, and that one partition of a query's state stands for.
TASK_BYTES, STATE_BYTES = 32 << 20, 4 << 20


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files at ``path``: a folder of arriving files, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        parent, name = os.path.split(path.rstrip("/"))
        # The file source watches folders; a one-file glob keeps it to this table.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available, then return it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def _bounded_tasks(spark: SparkSession, source: str) -> Iterator[None]:
    """Queries started within get more tasks for more input, rather than larger ones.

    A query keeps the settings of its first start.  Its state is split by what waits at ``source`` then.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    waiting = files.agg(F.sum("length")).first()[0] or 0
    split, partitions = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = {key: spark.conf.get(key) for key in (split, partitions)}
    spark.conf.set(split, TASK_BYTES)
    spark.conf.set(partitions, max(int(before[partitions]), -(-waiting // STATE_BYTES)))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _start(frame: DataFrame, sink, checkpoint: str, name: str, mode: str = "update") -> StreamingQuery:
    return (frame.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .queryName(name)
            .start())


# Customer history

_MEASURES = {"selling_price": "price", "coupon_discount": "disc", "quantity": "quant",
             "other_discount": "odisc"}


def customer_history_from_brand_states(states: DataFrame) -> DataFrame:
    """past_* features from per (customer, brand) partial states."""
    brands = states.withColumn("brand_disc", strict_mean_from_state("disc", "n_lines"))
    per_customer = brands.groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"),
        *[F.sum(f"{s}_{k}").alias(f"{s}_{k}") for s in _MEASURES.values() for k in ("sum", "nn")],
        F.count(F.lit(1)).alias("past_brand"),
        F.when(F.count("brand_disc") == F.count(F.lit(1)), F.avg("brand_disc")).alias("past_discperbrand"))
    return per_customer.select(
        "customer_id",
        *[strict_mean_from_state(short, "n_lines").alias(f"past_{short}") for short in _MEASURES.values()],
        F.col("past_brand").cast("long").alias("past_brand"), "past_discperbrand")


def start_customer_history(spark: SparkSession, source: str, items: DataFrame, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-customer history features current as purchase-line files arrive.

    State: running sums per (customer, brand).  Each micro-batch upserts the
    changed brand states and the rolled-up rows of the customers they belong to.
    """
    lines = file_stream(spark, source, TRANSACTIONS, max_files_per_trigger)
    keyed = lines.join(items.select("item_id", "brand"), "item_id", "left")
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for column, short in _MEASURES.items():
        aggs += [F.sum(column).alias(f"{short}_sum"), F.count(column).alias(f"{short}_nn")]
    states = keyed.groupBy("customer_id", "brand").agg(*aggs)
    brand_path, customer_path = f"{out_dir}/brand_states", f"{out_dir}/customer_history"

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, brand_path, epoch, ["customer_id", "brand"])
        session = batch.sparkSession
        changed = batch.select("customer_id").distinct()
        current = read_latest(session, brand_path, ["customer_id", "brand"], max_epoch=epoch)
        affected = current.join(changed, "customer_id", "left_semi")
        write_epoch(customer_history_from_brand_states(affected), customer_path, epoch, ["customer_id"])

    return _start(states, sink, checkpoint, "customer_history")


def read_customer_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current customer history table kept by :func:`start_customer_history`."""
    return read_latest(spark, f"{out_dir}/customer_history", ["customer_id"])


# Monthly discount counts

def start_month_discounts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per (customer, month) line and discounted-line counts current; bad dates in month NULL."""
    lines = file_stream(spark, source, TRANSACTIONS, max_files_per_trigger)
    states = (lines.withColumn("month", F.month(parse_ymd("date")))
              .groupBy("customer_id", "month")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.count("coupon_discount").alias("disc_nn"),
                   F.count_if(F.col("coupon_discount") < 0).alias("disc_below")))
    path = f"{out_dir}/month_discounts"
    keys = ["customer_id", "month"]
    return _start(states, lambda batch, epoch: write_epoch(batch, path, epoch, keys), checkpoint, "month_discounts")


def read_month_discounts(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, f"{out_dir}/month_discounts", ["customer_id", "month"])
    return latest.select(
        "customer_id", "month", "n_lines",
        F.when(F.col("disc_nn") == F.col("n_lines"), F.col("disc_below")).alias("disc_lines"))


# Daily item sales

def start_daily_item_sales(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep daily totals per item current; a late line revises its own day."""
    lines = file_stream(spark, source, TRANSACTIONS, max_files_per_trigger)
    states = (lines.withColumn("day", parse_ymd("date")).filter(F.col("day").isNotNull())
              .groupBy("day", "item_id")
              .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
                   F.sum("selling_price").alias("sales"), F.sum("coupon_discount").alias("disc_sum"),
                   F.count("coupon_discount").alias("disc_nn")))
    path = f"{out_dir}/daily_item_sales"
    keys = ["day", "item_id"]
    with _bounded_tasks(spark, source):
        return _start(states, lambda batch, epoch: write_epoch(batch, path, epoch, keys), checkpoint, "daily_item_sales")


def read_daily_item_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, f"{out_dir}/daily_item_sales", ["day", "item_id"])
    return latest.select(
        "day", "item_id", "n_lines", "quantity", "sales",
        F.when(F.col("disc_nn") == F.col("n_lines"), F.col("disc_sum")).alias("coupon_discount"))


# Offer scoring

def start_offer_scoring(spark: SparkSession, source: str, trained: TrainedFolds, tables: RawTables, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving offers with the stored fold models and keep one (id, score) row per offer.

    Offers that the models' feature matrix holds are scored from it.  For those that came
    later, features are looked up in ``tables``, whose purchases are summarised once per
    start, when the first such offer arrives.  Each micro-batch replaces its own epoch of the
    keyed score table, so that a replay adds nothing.
    """
    path = f"{out_dir}/offer_scores"
    known = trained.matrix.select("id", "features")
    inputs = cache(lambda: feature_inputs(tables))

    def sink(batch: DataFrame, epoch: int) -> None:
        scores = mean_scores(batch.join(known, "id"), trained.models)
        later = batch.join(known, "id", "left_anti")
        if not later.isEmpty():
            scores = scores.unionByName(candidate_scores(trained, tables, inputs(), later))
        write_epoch(scores, path, epoch, ["id"])

    return _start(file_stream(spark, source, TEST_OFFERS, max_files_per_trigger), sink, checkpoint, "offer_scoring",
                  mode="append")


def read_offer_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/offer_scores", ["id"])
