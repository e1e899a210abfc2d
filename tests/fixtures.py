"""Small hand-built inputs for unit tests.

All rows here are made up for the tests: six offers, two campaigns, five
items and six purchase lines chosen so every NULL, repeat and empty-set rule
of the feature table is exercised.
"""

from __future__ import annotations

from offerlens.schemas import (
    CAMPAIGNS, COUPON_ITEMS, DEMOGRAPHICS, ITEMS, TEST_OFFERS, TRAIN_OFFERS, TRANSACTIONS,
)
from offerlens.sources.tables import RawTables

TRAIN = [(1, 1, 1, 1, 1), (2, 1, 2, 1, 0), (3, 2, 1, 2, 0), (4, 2, 3, 2, 1)]
TEST = [(5, 2, 1, 3), (6, 2, 9, 1)]
CAMPAIGN_ROWS = [(1, "X", "01/01/13", "31/01/13"), (2, "Y", "15/01/13", "28/02/13")]
DEMOGRAPHIC_ROWS = [(1, "26-35", "Married", 0, "2", "", 4), (2, "26-35", "", 1, "5+", "3+", 7)]
ITEM_ROWS = [(101, 1, "Local", "Food"), (102, 1, "Local", "Food"), (103, 2, "Established", "Drug"),
             (104, 2, "Established", "Food"), (105, 3, "Established", "Drug")]
MAPPING_ROWS = [(1, 101), (1, 101), (1, 103), (2, 102), (2, 104), (3, 103), (3, 105)]
LINE_ROWS = [
    ("2012-01-10", 1, 101, 1, 10.0, 0.0, -2.0),
    ("2013-01-20", 1, 101, 3, 30.0, -4.0, -4.0),
    ("2013-02-05", 1, 103, 2, 50.0, -2.0, 0.0),
    ("2013-02-11", 2, 102, 1, 40.0, 0.0, 0.0),
    ("2013-03-01", 2, 103, 1, 70.0, -6.0, -8.0),
    ("2013-03-09", 2, 104, 4, 100.0, 0.0, 0.0),
]


def golden_tables(spark) -> RawTables:
    return RawTables(
        campaigns=spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGNS),
        items=spark.createDataFrame(ITEM_ROWS, ITEMS),
        coupon_items=spark.createDataFrame(MAPPING_ROWS, COUPON_ITEMS),
        demographics=spark.createDataFrame(DEMOGRAPHIC_ROWS, DEMOGRAPHICS),
        transactions=spark.createDataFrame(LINE_ROWS, TRANSACTIONS),
        train=spark.createDataFrame(TRAIN, TRAIN_OFFERS),
        test=spark.createDataFrame(TEST, TEST_OFFERS),
    )
