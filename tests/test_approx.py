"""Approximate reach and quantile jobs against exact counts and ranks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from offerlens import queries as q
from offerlens.sources.tables import read_tables


def test_item_reach_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = q.approx_item_reach(spark, folder)
    t = read_tables(spark, folder).transactions
    exact = t.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"))
    rows = got.join(exact, "item_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["n_lines"] == r["n"]
        assert abs(r["n_customers"] - r["c"]) <= 0.05 * r["c"]


def test_coupon_reach_estimate(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {r["coupon_id"]: r for r in q.coupon_reach(spark, folder).collect()}
    for r in q.approx_coupon_reach(spark, folder).collect():
        e = exact[r["coupon_id"]]
        assert r["n_items"] == e["n_items"]
        assert abs(r["n_buyers"] - e["n_buyers"]) <= 0.05 * e["n_buyers"]


def test_price_quantile_ranks(spark, data_root):
    folder = str(data_root / "sf0.01")
    t = read_tables(spark, folder)
    lines = t.transactions.join(t.items.select("item_id", "category"), "item_id", "left")
    prices = {}
    for r in lines.select("category", "selling_price").collect():
        prices.setdefault(r["category"], []).append(r["selling_price"])
    for r in q.approx_category_price_quantiles(spark, folder).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["n_lines"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qv * n)
            lo = sum(v < r[col] for v in values) + 1
            hi = sum(v <= r[col] for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["category"], col)


def test_daily_active_customers(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {(r["day"], r["category"]): r for r in q.daily_category_sales(spark, folder).collect()}
    for r in q.approx_daily_active_customers(spark, folder).collect():
        e = exact[(r["day"], r["category"])]
        assert r["n_lines"] == e["n_lines"]
        assert abs(r["n_customers"] - e["n_customers"]) <= 0.05 * e["n_customers"]
