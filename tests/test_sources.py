"""CSV exports round-trip into the same typed tables; the quarantine keeps every line."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest

from offerlens import queries as q
from offerlens.schemas import ITEMS, RAW_TABLES
from offerlens.sources.imports import column_profile, import_csv_tables
from offerlens.sources.tables import read_csv, read_tables, write_csv_tables
from tests.compare import sorted_rows
from tests.fixtures import golden_tables


def test_csv_round_trip_keeps_empty_text_and_nulls(spark, data_root):
    folder = str(data_root / "odd")
    tables = read_tables(spark, folder)
    out = tempfile.mkdtemp(prefix="csv-")
    write_csv_tables(tables, out)
    back = read_tables(spark, out, fmt="csv")
    for name in ("campaigns", "items", "coupon_items", "demographics", "transactions", "train", "test"):
        a, b = getattr(tables, name), getattr(back, name)
        assert a.schema == b.schema, name
        assert sorted_rows(a.collect()) == sorted_rows(b.collect()), name


def test_quarantine_counts(spark, data_root):
    folder = str(data_root / "odd")
    out = q.transaction_quarantine(spark, folder)
    total = read_tables(spark, folder).transactions.count()
    assert out.count() == total
    assert out.filter("status = 'loaded' and date is null").count() == 0
    assert out.filter("status = 'quarantined'").count() == out.filter("date is null").count()


# Made up for the test: every kind of text that a CSV file has to quote.
ODD_TEXTS = ["a,b", 'say "hi"', '"', '""', "two\nlines", "\n", "\r\n,\"", " blanks ", "back\\slash", '\\"', "é–ü", "'", "#x", "", None, "NA ", "x\ty"]


def test_hand_written_csv(spark, tmp_path):
    (tmp_path / "items.csv").write_text(
        'item_id,brand,brand_type,category\n1,7,"Local, own","say ""hi"""\n2,NA,,"first\nsecond, third"\n'
        '3,x,NA, Pantry \n4,,"","5"" pipe"\n5,8,"N\\A",5" pipe\n', newline="")
    rows = [tuple(r) for r in read_csv(spark, f"{tmp_path}/items.csv", ITEMS).orderBy("item_id").collect()]
    assert rows == [(1, 7, "Local, own", 'say "hi"'), (2, None, "", "first\nsecond, third"), (3, None, None, " Pantry "),
                    (4, None, "", '5" pipe'), (5, 8, "N\\A", '5" pipe')]


def test_odd_text_round_trip(spark, tmp_path):
    odd = [(i, i, text, text) for i, text in enumerate(ODD_TEXTS)]
    tables = replace(golden_tables(spark), items=spark.createDataFrame(odd, ITEMS).repartition(3))
    write_csv_tables(tables, str(tmp_path / "csv"))
    profile = import_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    back = read_tables(spark, str(tmp_path / "tables"))
    assert sorted_rows(back.items.collect()) == sorted_rows(odd)
    assert sorted_rows(back.transactions.collect()) == sorted_rows(tables.transactions.collect())
    counts = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.collect()}
    assert counts["item_data", "category"] == (len(odd), 1, 1, len(odd) - 1)
    assert counts["coupon_item_mapping", "item_id"] == (7, 0, 0, 5)
    assert len(counts) == sum(len(s) for s in RAW_TABLES.values())
    with pytest.raises(Exception, match="already exists"):
        import_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, ""), (None, None), (float("nan"), "A"), (1.5, "a")], "x double, t string")
    assert {tuple(r) for r in column_profile(df).collect()} == {("x", 5, 1, 0, 3), ("t", 5, 1, 1, 3)}
    assert {tuple(r) for r in column_profile(df.limit(0)).collect()} == {("x", 0, 0, 0, 0), ("t", 0, 0, 0, 0)}
