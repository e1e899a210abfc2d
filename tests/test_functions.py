"""Single-operator cases: dates, flags, strict aggregates, encoders, weights, AUC and stopping."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions.aggregates import count_distinct_null_as_value, strict_avg, strict_sum
from offerlens.functions.dates import parse_dmy_two_digit_year, parse_ymd
from offerlens.functions.ranking import auc_by_group, row_numbers
from offerlens.operators.encoding import frequency_encode, label_encode
from offerlens.operators.purchases import discount_flag


def test_two_digit_years_and_bad_days(spark):
    df = spark.createDataFrame([("01/02/68",), ("01/02/69",), ("1/2/13",), ("31/02/13",), ("",), (None,),
                                ("2013-02-01",)], "s string")
    got = [r[0] for r in df.select(parse_dmy_two_digit_year("s").cast("string")).collect()]
    assert got == ["2068-02-01", "1969-02-01", "2013-02-01", None, None, None, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2021-02-29",), ("2022-13-01",), ("2021-1-4",), ("2020-02-29",),
                                ("21-01-04",)], "s string")
    got = [r[0] for r in df.select(parse_ymd("s").cast("string")).collect()]
    assert got == [None, None, "2021-01-04", "2020-02-29", None]


def test_discount_flag_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "coupon_discount double")
    assert [r[0] for r in df.select(discount_flag()).collect()] == [1, 0, 0, None]


def test_strict_aggregates_and_null_distinct(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    row = df.agg(strict_avg("x"), strict_sum("x")).first()
    assert row[0] is None and row[1] is None
    d = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x long")
    assert d.agg(count_distinct_null_as_value("x")).first()[0] == 3


def test_frequency_encode_counts_null_and_empty_apart(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, ""), (4, None), (5, None)], "id long, v string")
    got = dict(frequency_encode(df, ["v"], keep=["id"]).select("id", "v").collect())
    assert got == {1: 2, 2: 2, 3: 1, 4: 2, 5: 2}


def test_label_encode_sorted_codes(spark):
    df = spark.createDataFrame([(1, 10), (2, 2), (3, 10), (4, None)], "id long, v long")
    got = dict(label_encode(df, ["v"], keep=["id"]).select("id", "v").collect())
    assert got == {1: 2, 2: 1, 3: 2, 4: None}


def test_label_encode_text_by_code_point(spark):
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, ""), (4, "b "), (5, "a")], "id long, v string")
    got = dict(label_encode(df, ["v"], keep=["id"]).select("id", "v").collect())
    assert got == {3: 1, 2: 2, 5: 3, 1: 4, 4: 5}


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.4), (0, 0.2), (1, 0.4)], "y int, s double")
    assert auc_by_group(df, "y", "s").first()["auc"] == pytest.approx(0.875)


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400)
    s = np.round(rng.normal(size=400) + y, 1)
    df = spark.createDataFrame([(int(a), float(b), int(g)) for a, b, g in zip(y, s, rng.integers(0, 3, 400))],
                               "y int, s double, g int")
    got = {r["g"]: r["auc"] for r in auc_by_group(df, "y", "s", ["g"], num_buckets=5).collect()}
    for g in range(3):
        pos, neg = s[(y == 1) & (df.toPandas().g.to_numpy() == g)], s[(y == 0) & (df.toPandas().g.to_numpy() == g)]
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
            len(pos) * len(neg))
        assert got[g] == pytest.approx(want)


def test_row_numbers_are_global(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"), (F.col("id") % 2).alias("g"))
    got = row_numbers(df, ["v"], ["g"], num_buckets=7).collect()
    for g in (0, 1):
        ordered = sorted((r["v"], r["row_number"]) for r in got if r["g"] == g)
        assert [rn for _, rn in ordered] == list(range(1, 501))
