"""Plan checks: the feature table stays in built-in expressions and partitioned operators."""

from __future__ import annotations

from offerlens.plans.features import feature_table
from offerlens.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, data_root):
    df = feature_table(read_tables(spark, str(data_root / "sf0.01")))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, data_root):
    from offerlens import queries as q
    plan = _plan(q.item_stats(spark, str(data_root / "sf0.01")))
    scan = [line for line in plan.split("\n") if "customer_transactions" in line][0]
    assert "ReadSchema: struct<customer_id:bigint,item_id:bigint,selling_price:double,coupon_discount:double" \
        in plan or "other_discount" not in scan
