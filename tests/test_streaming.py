"""Streaming jobs: restart from the checkpoint without losing or double counting lines."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from offerlens.operators import purchases
from offerlens.sources.tables import read_tables
from offerlens.streaming import jobs
from tests.compare import sorted_rows


def _chunks(spark, folder, out):
    """Write the purchase lines as three arrival files; the last holds lines dated earlier."""
    lines = read_tables(spark, folder).transactions
    bucket = F.abs(F.xxhash64(*lines.columns)) % 3
    early = lines.filter(F.col("date") < "2021-07-01")
    late = lines.filter(F.col("date") >= "2021-07-01")
    parts = [late.filter(bucket != 0), early.filter(bucket != 0), lines.filter(bucket == 0)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{out}/stage-{i}")
    return lines


def _arrive(spark, work, source, i):
    """Drop arrival file ``i`` into the watched folder."""
    os.makedirs(source, exist_ok=True)
    stage = f"{work}/chunks/stage-{i}"
    (data_file,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
    shutil.copy(f"{stage}/{data_file}", f"{source}/part-{i}.parquet")


def test_month_discounts_survive_restart(spark, data_root):
    folder = str(data_root / "odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    lines = _chunks(spark, folder, f"{work}/chunks")
    source = f"{work}/source"
    checkpoint, out = f"{work}/checkpoint", f"{work}/out"
    _arrive(spark, work, source, 0)
    jobs.run_until_caught_up(jobs.start_month_discounts(spark, source, out, checkpoint))
    for i in (1, 2):
        _arrive(spark, work, source, i)
    jobs.run_until_caught_up(jobs.start_month_discounts(spark, source, out, checkpoint))
    # A third start with nothing new must leave the table as it is.
    jobs.run_until_caught_up(jobs.start_month_discounts(spark, source, out, checkpoint))
    got = jobs.read_month_discounts(spark, out)
    expected = purchases.customer_month_discounts(lines)
    assert sorted_rows(got.collect()) == sorted_rows(expected.select(*got.columns).collect())


def test_customer_history_survives_restart(spark, data_root):
    folder = str(data_root / "odd")
    work = tempfile.mkdtemp(prefix="stream-test-")
    lines = _chunks(spark, folder, f"{work}/chunks")
    items = read_tables(spark, folder).items
    source, checkpoint, out = f"{work}/source", f"{work}/checkpoint", f"{work}/out"
    for i in range(3):
        _arrive(spark, work, source, i)
        jobs.run_until_caught_up(jobs.start_customer_history(spark, source, items, out, checkpoint))
    got = jobs.read_customer_history(spark, out)
    expected = purchases.customer_history(purchases.customer_item_summary(lines), items)
    g, e = sorted_rows(got.collect()), sorted_rows(expected.select(*got.columns).collect())
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[0] == b[0] and a[5] == b[5]
        for x, y in zip(a[1:], b[1:]):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(y))


def test_daily_sales_get_more_tasks_for_more_input(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "STATE_BYTES", 1000)
    source = str(data_root / "sf0.001" / "customer_transactions.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = jobs.run_until_caught_up(jobs.start_daily_item_sales(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] > int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
