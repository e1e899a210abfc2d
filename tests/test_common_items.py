"""Items that a coupon covers and its customer has bought, over made-up purchases."""

from __future__ import annotations

from offerlens.operators.baskets import common_item_rows


def test_common_items_are_found_without_a_row_per_offered_item(spark):
    pairs = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (3, 7)], "coupon_id long, customer_id long")
    mapping = spark.createDataFrame([(1, 2), (1, 1), (1, 2), (2, 3), (2, 4)], "coupon_id long, item_id long")
    bought = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (7, 4), (9, 3)], "customer_id long, item_id long")
    rows = common_item_rows(pairs, mapping, bought)
    found = list(map(tuple, rows.collect()))
    assert sorted(found) == [(1, 7, 1), (1, 7, 2), (2, 7, 4)]
    # A pair's items come in order, whatever the order of the mapping rows.
    assert [row for row in found if row[0] == 1] == [(1, 7, 1), (1, 7, 2)]
    # Every join is on the coupon or the customer alone, so none needs a row for each offered item.
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("item_id" in line for line in joins)
