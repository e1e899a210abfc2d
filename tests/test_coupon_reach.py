"""Reach of coupons over made-up purchases."""

from __future__ import annotations

from offerlens.operators.reports import coupon_reach


def test_reach_counts_each_buyer_once_without_copying_rows_per_count(spark):
    # Made-up rows: coupon 1 has items 1 and 2 (one row repeated), coupon 2 items 2 and 3, coupon 3 an unsold item.
    mapping = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 2), (2, 3), (3, 9)], "coupon_id long, item_id long")
    summary = spark.createDataFrame([(7, 1, 2), (7, 2, 1), (8, 2, 4), (9, 5, 1)],
                                    "customer_id long, item_id long, n_lines long")
    reach = coupon_reach(mapping, summary, summary.select("item_id").distinct())
    assert sorted(map(tuple, reach.collect())) == [(1, 2, 2, 2, 7), (2, 2, 1, 2, 5), (3, 1, 0, 0, 0)]
    assert "Expand" not in reach._jdf.queryExecution().optimizedPlan().toString()
