"""All 33 features of six hand-checked offers, on raw ids and with the as-written key handling."""

from __future__ import annotations

from fractions import Fraction as Fr

import pytest

from offerlens.plans.features import FEATURES, KEY_SENSITIVE, feature_table
from tests.fixtures import golden_tables

N = None
RAW = {
    "campaign_id": [2, 2, 4, 4, 4, 4],
    "coupon_id": [3, 1, 3, 1, 3, 1],
    "customer_id": [3, 3, 2, 2, 1, 3],
    "campaign_type": [2, 2, 4, 4, 4, 4],
    "age_range": [5, 5, 5, 5, 1, 5],
    "marital_status": [3, 3, 2, 2, 1, 3],
    "rented": [3, 3, 2, 2, 1, 3],
    "family_size": [3, 3, 2, 2, 1, 3],
    "no_of_children": [3, 3, 2, 2, 1, 3],
    "income_bracket": [4, 4, 7, 7, N, 4],
    "avg_price": [Fr(100, 3), 70, Fr(100, 3), N, Fr(100, 3), N],
    "avg_disc": [Fr(-10, 3), 0, Fr(-10, 3), N, Fr(-10, 3), N],
    "avg_price_common": [40, N, 60, 60, N, N],
    "avg_disc_common": [Fr(-7, 2), N, -4, -4, N, N],
    "count_item": [2, 2, 2, 2, 2, 0],
    "past_price": [30, 30, 70, 70, N, 30],
    "past_disc": [-2, -2, Fr(-8, 3), Fr(-8, 3), N, -2],
    "past_quant": [2, 2, 2, 2, N, 2],
    "past_odisc": [-2, -2, -2, -2, N, -2],
    "past_brand": [2, 2, 2, 2, N, 2],
    "past_discperbrand": [Fr(-3, 2), Fr(-3, 2), -2, -2, N, Fr(-3, 2)],
    "cat_price_custom": [48, 48, N, N, 50, 48],
    "cat_disc_custom": [-2, -2, N, N, Fr(-7, 3), -2],
    "brand_price_custom": [Fr(136, 3), Fr(136, 3), N, N, Fr(380, 9), Fr(136, 3)],
    "brand_disc_custom": [Fr(-34, 15), Fr(-34, 15), N, N, Fr(-20, 9), Fr(-34, 15)],
    "cat_price_coupon": [50, 45, 50, N, 50, N],
    "cat_disc_coupon": [Fr(-7, 3), Fr(-3, 2), Fr(-7, 3), N, Fr(-7, 3), N],
    "brand_price_coupon": [Fr(380, 9), 50, Fr(380, 9), N, Fr(380, 9), N],
    "brand_disc_coupon": [Fr(-20, 9), Fr(-7, 3), Fr(-20, 9), N, Fr(-20, 9), N],
    "local_type_count": [1, 1, 1, N, 1, N],
    "estab_type_count": [1, 1, 1, N, 1, N],
    "disc_count_custom": [2, 2, 1, 1, N, 2],
    "disc_count_month": [2, 2, 0, 0, N, 0],
}
AS_WRITTEN = dict(RAW)
AS_WRITTEN.update({
    "cat_price_custom": [N] * 6, "cat_disc_custom": [N] * 6,
    "brand_price_custom": [N] * 6, "brand_disc_custom": [N] * 6,
    "cat_price_coupon": [N, 50, N, 50, N, 50],
    "cat_disc_coupon": [N, Fr(-7, 3), N, Fr(-7, 3), N, Fr(-7, 3)],
    "brand_price_coupon": [N, Fr(380, 9), N, Fr(380, 9), N, Fr(380, 9)],
    "brand_disc_coupon": [N, Fr(-20, 9), N, Fr(-20, 9), N, Fr(-20, 9)],
    "disc_count_custom": [N, N, 1, 1, 2, N],
    "disc_count_month": [N, N, 0, 0, 0, N],
})


@pytest.mark.parametrize("keys,expected", [("raw", RAW), ("as_written", AS_WRITTEN)])
def test_golden_features(spark, keys, expected):
    rows = {r["id"]: r for r in feature_table(golden_tables(spark), keys=keys).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    for feature in FEATURES:
        for i, want in enumerate(expected[feature], start=1):
            got = rows[i][feature]
            if want is None:
                assert got is None, (keys, feature, i, got)
            else:
                assert got is not None and abs(got - float(want)) < 1e-9, (keys, feature, i, got, want)


def test_modes_differ_only_in_key_sensitive_features(spark):
    t = golden_tables(spark)
    raw = {r["id"]: r for r in feature_table(t, "raw").collect()}
    written = {r["id"]: r for r in feature_table(t, "as_written").collect()}
    for f in FEATURES:
        if f not in KEY_SENSITIVE:
            assert all(raw[i][f] == written[i][f] for i in raw), f


def test_labels_and_split_columns(spark):
    rows = {r["id"]: r for r in feature_table(golden_tables(spark)).collect()}
    assert [rows[i]["is_train"] for i in range(1, 7)] == [True] * 4 + [False] * 2
    assert [rows[i]["redemption_status"] for i in range(1, 7)] == [1, 0, 0, 1, None, None]
