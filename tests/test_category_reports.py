"""Category affinity per offer and campaign lift by type, on small hand-built rows.

All rows here are made up for the tests.  Categories include a trailing blank,
lower case, empty text and NULL; one purchased item is absent from the item
table, one line has an impossible date and one a NULL discount, one offer names
a campaign the campaign table lacks, and one campaign has no offers.
"""

from __future__ import annotations

import datetime as dt

import pytest

from offerlens.operators.baskets import category_key, customer_coupon_affinity
from offerlens.operators.offers import union_offers
from offerlens.operators.purchases import customer_item_summary
from offerlens.operators.reports import (
    affinity_drift_by_campaign_type, campaign_lift_by_type, coupon_discount_timing, redemption_by_affinity_band,
)
from offerlens.schemas import CAMPAIGNS, COUPON_ITEMS, ITEMS, TEST_OFFERS, TRAIN_OFFERS, TRANSACTIONS
from offerlens.sources.typed import typed_campaigns, typed_transactions

ITEM_ROWS = [(201, 1, "Local", "Pantry"), (202, 1, "Local", "pantry "), (203, 2, "Local", ""),
             (204, 2, "Local", None), (205, 3, "Established", "Dairy")]
MAPPING_ROWS = [(1, 201), (1, 201), (1, 205), (2, 203), (2, 204)]
LINE_ROWS = [
    ("2013-01-05", 10, 202, 1, 5.0, 0.0, -1.0),
    ("2013-01-20", 10, 202, 1, 5.0, 0.0, 0.0),
    ("2013-02-01", 10, 205, 1, 3.0, 0.0, None),
    ("2013-02-29", 10, 203, 1, 2.0, 0.0, 0.0),
    ("2013-03-01", 10, 299, 1, 9.0, 0.0, -2.0),
]
CAMPAIGN_ROWS = [(1, "X", "01/01/13", "31/01/13"), (2, "Y", "15/01/13", "28/02/13"),
                 (3, "X", "10/01/13", "20/01/13")]
TRAIN = [(1, 1, 1, 10, 1), (2, 1, 2, 10, 0), (3, 2, 3, 10, 0), (4, 1, 1, 20, 0), (6, 9, 1, 30, 1)]
TEST = [(5, 2, 1, 10)]


@pytest.fixture(scope="module")
def offers(spark):
    return union_offers(spark.createDataFrame(TRAIN, TRAIN_OFFERS), spark.createDataFrame(TEST, TEST_OFFERS))


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINE_ROWS, TRANSACTIONS)


def test_category_key_folds_text(spark):
    df = spark.createDataFrame([("Pantry",), ("pantry ",), ("",), ("  ",), (None,)], "category string")
    assert [r[0] for r in df.select(category_key()).collect()] == ["pantry", "pantry", None, None, None]


def test_affinity_per_offer(spark, offers, lines):
    got = customer_coupon_affinity(offers, spark.createDataFrame(MAPPING_ROWS, COUPON_ITEMS),
                                   customer_item_summary(lines), spark.createDataFrame(ITEM_ROWS, ITEMS))
    rows = {r["id"]: (r["n_coupon_categories"], r["n_shared_categories"], r["n_lines"],
                      r["n_category_lines"], r["affinity"]) for r in got.collect()}
    assert rows == {
        1: (2, 2, 5, 3, 0.6),   # pantry (two spellings) and dairy; blank, NULL and unknown items never match
        2: (0, 0, 5, 0, 0.0),   # a coupon whose items have no category
        3: (0, 0, 5, 0, 0.0),   # a coupon without mapping rows
        4: (2, 0, 0, 0, None),  # a customer without purchases
        5: (2, 2, 5, 3, 0.6),   # test offers are scored the same way
        6: (2, 0, 0, 0, None),
    }


def test_redemption_by_affinity_band(spark, offers, lines):
    affinity = customer_coupon_affinity(offers, spark.createDataFrame(MAPPING_ROWS, COUPON_ITEMS),
                                        customer_item_summary(lines), spark.createDataFrame(ITEM_ROWS, ITEMS))
    got = redemption_by_affinity_band(affinity, spark.createDataFrame(TRAIN, TRAIN_OFFERS))
    rows = {r["band"]: (r["n_offers"], r["n_redeemed"], r["mean_affinity"], r["rate"]) for r in got.collect()}
    # The test offer (id 5) is left out; customers without purchases form the NULL band.
    assert rows == {7: (1, 1, 0.6, 1.0), 1: (2, 0, 0.0, 0.0), None: (2, 1, None, 0.5)}


def test_affinity_drift_by_campaign_type(spark, offers, lines):
    affinity = customer_coupon_affinity(offers, spark.createDataFrame(MAPPING_ROWS, COUPON_ITEMS),
                                        customer_item_summary(lines), spark.createDataFrame(ITEM_ROWS, ITEMS))
    got = affinity_drift_by_campaign_type(affinity,
                                          typed_campaigns(spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS)))
    rows = {(r["campaign_type"], r["part"]): tuple(r)[2:] for r in got.collect()}
    assert rows.keys() == {("X", "train"), ("Y", "train"), ("Y", "test"), (None, "train")}
    n, none, mean, sd = rows[("X", "train")]
    assert (n, none) == (3, 1) and mean == pytest.approx(0.3) and sd == pytest.approx(0.3)
    assert rows[("Y", "train")] == (1, 0, 0.0, 0.0)
    assert rows[("Y", "test")][:2] == (1, 0) and rows[("Y", "test")][2] == pytest.approx(0.6)
    assert rows[(None, "train")] == (1, 1, None, None)


# Discounted lines of coupon 1's items: one on a day inside both of its overlapping windows, one after
# them, an exact repeat inside, and lines with a bad date, a NULL or a zero discount that do not count.
TIMING_LINES = [
    ("2013-01-20", 40, 201, 1, 5.0, 0.0, -1.0),
    ("2013-03-15", 40, 201, 1, 5.0, 0.0, -1.0),
    ("2013-02-10", 40, 205, 1, 3.0, 0.0, -0.5),
    ("2013-02-10", 40, 205, 1, 3.0, 0.0, -0.5),
    ("2013-02-29", 40, 205, 1, 3.0, 0.0, -0.5),
    ("2013-01-21", 40, 201, 1, 5.0, 0.0, None),
    ("2013-01-22", 40, 201, 1, 5.0, 0.0, 0.0),
]


def test_coupon_discount_timing(spark, offers):
    got = coupon_discount_timing(offers, typed_campaigns(spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS)),
                                 spark.createDataFrame(MAPPING_ROWS, COUPON_ITEMS),
                                 typed_transactions(spark.createDataFrame(TIMING_LINES, TRANSACTIONS)))
    rows = {r["coupon_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows == {
        1: (3, 2, 4, 3, 0.75),   # campaigns 1, 2 and the unknown 9
        2: (1, 2, 0, 0, None),   # its items have no discounted lines
        3: (1, 0, 0, 0, None),   # no mapping rows
    }


def test_campaign_lift_by_type(spark, offers, lines):
    got = campaign_lift_by_type(offers, typed_campaigns(spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS)),
                                typed_transactions(lines))
    rows = {(r["campaign_type"], r["campaign_month"]): tuple(r)[2:] for r in got.collect()}
    jan = dt.date(2013, 1, 1)
    assert rows == {
        # campaigns 1 and 3; customers 10 and 20 bought twice in January, once with a coupon
        ("X", jan): (2, 3, 0, 1, 1 / 3, 2, 1, 0.5),
        # campaign 2: the NULL discount on 1 February counts as not discounted
        ("Y", jan): (1, 1, 1, 0, 0.0, 2, 0, 0.0),
        # campaign 9 is not in the campaign table
        (None, None): (1, 1, 0, 1, 1.0, 0, 0, None),
    }
