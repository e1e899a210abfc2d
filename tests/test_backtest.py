"""The backtest sees no purchase from after an offer's campaign began, and no held-out label."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from offerlens.functions.dates import parse_ymd
from offerlens.operators.offers import union_offers
from offerlens.plans.backtest import campaign_backtest, features_before_start, split_by_start
from offerlens.plans.features import feature_table
from offerlens.schemas import CAMPAIGNS, TRAIN_OFFERS
from offerlens.sources.tables import RawTables
from offerlens.sources.typed import typed_campaigns
from tests.compare import _close, _norm
from tests.fixtures import TRAIN, golden_tables


def assert_as_of_start(tables: RawTables) -> None:
    """Each offer's features equal those of the ordinary plan over the lines before its campaign's start."""
    got = {r.id: r for r in features_before_start(tables).collect()}
    starts = union_offers(tables.train, tables.test).join(typed_campaigns(tables.campaigns), "campaign_id").select("id", "start_date")
    by_start = {}
    for offer, start in starts.collect():
        by_start.setdefault(start, set()).add(offer)
    assert set(got) == set().union(*by_start.values())
    for start, offers in by_start.items():
        before = replace(tables, transactions=tables.transactions.filter(parse_ymd("date") < F.lit(start)))
        for row in feature_table(before).collect():
            if row.id in offers:
                differ = [c for c in row.asDict() if not _close(_norm(row[c]), _norm(got[row.id][c]))]
                assert not differ, (start, row, got[row.id])


def test_features_are_as_of_each_start(spark):
    # Made-up offers: two campaigns that start on one day, one on a later day, one without a known start.
    campaigns = [(1, "X", "01/02/13", "28/02/13"), (2, "Y", "12/02/13", "28/02/13"), (3, "Y", "1/2/13", "31/12/13"),
                 (4, "X", "31/02/13", "01/03/13"), (5, "X", "05/03/13", "01/04/13")]
    train = [*TRAIN, (7, 3, 1, 1, 0), (8, 3, 3, 3, 1), (9, 4, 1, 1, 1), (10, 5, 3, 2, 0), (11, 5, 1, 1, 1), (12, 9, 1, 1, 1)]
    tables = replace(golden_tables(spark), campaigns=spark.createDataFrame(campaigns, CAMPAIGNS),
                     train=spark.createDataFrame(train, TRAIN_OFFERS))
    parted = split_by_start(tables)
    assert {r.campaign_id for r in parted.train.collect()} == {1, 3}
    assert {r.campaign_id for r in parted.test.collect()} == {2, 5}
    assert "redemption_status" not in parted.test.columns
    assert_as_of_start(parted)


def stored(tables: RawTables, folder) -> str:
    names = {"campaigns": "campaign_data", "items": "item_data", "coupon_items": "coupon_item_mapping",
             "demographics": "customer_demographics", "transactions": "customer_transactions",
             "train": "train_offers", "test": "test_offers"}
    for attribute, name in names.items():
        getattr(tables, attribute).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
