"""Purchase rollups over made-up lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlens.operators.purchases import customer_brand_discount, customer_item_summary, line_states
from offerlens.schemas import TRANSACTIONS


def test_single_lines_roll_up_like_summed_pairs(spark):
    lines = spark.createDataFrame([
        ("2013-01-02", 1, 10, 1, 5.0, 0.0, -1.0), ("2013-01-02", 1, 10, 1, 5.0, 0.0, -1.0),
        ("2013-01-03", 1, 11, 2, 7.0, -1.0, 0.0), ("2013-01-03", 1, 99, 1, 1.0, 0.0, None),
        ("2013-01-04", 2, 10, 1, None, None, -3.0)], TRANSACTIONS)
    items = spark.createDataFrame([(10, 5), (11, 5)], "item_id long, brand long")
    states = line_states(lines)
    assert states.columns == customer_item_summary(lines).columns
    result = customer_brand_discount(states, items)
    assert set(map(tuple, result.collect())) == {(1, 5, 3, -2 / 3), (1, None, 1, None), (2, 5, 1, -3.0)}
    # Lines are grouped once, by customer and brand.
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def test_monthly_summary_keeps_a_customer_in_one_partition(spark):
    # Made-up lines: three customers, each with many items, over several partitions.
    lines = spark.createDataFrame([("2013-01-02", i % 3, i, 1, 5.0, 0.0, -1.0) for i in range(60)], TRANSACTIONS).repartition(4)
    summary = customer_item_summary(lines, by_month=True)
    assert summary.count() == 60
    places = summary.select("customer_id", F.spark_partition_id().alias("place")).distinct()
    assert places.count() == 3
