"""Results do not depend on row order or partitioning of the inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlens.plans.features import feature_table
from offerlens.sources.tables import RawTables, read_tables
from tests.compare import sorted_rows


def _shuffled(t: RawTables, seed: int, parts: int) -> RawTables:
    return RawTables(**{name: getattr(t, name).repartition(parts).orderBy(F.rand(seed)).repartition(parts)
                        for name in ("campaigns", "items", "coupon_items", "demographics", "transactions",
                                     "train", "test")})


def test_feature_table_ignores_row_order(spark, data_root):
    t = read_tables(spark, str(data_root / "odd"))
    base = sorted_rows(feature_table(t).collect())
    again = sorted_rows(feature_table(_shuffled(t, 5, 3)).collect())
    assert len(base) == len(again) == t.train.count() + t.test.count()
    for a, b in zip(base, again):
        for x, y in zip(a, b):
            assert (x == y) or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(y)))


def test_common_items_are_subsets(spark, data_root):
    from offerlens import queries as q
    folder = str(data_root / "odd")
    sets = q.offer_item_sets(spark, folder).join(q.offer_common_items(spark, folder), "id")
    bad = sets.filter(
        (F.size(F.array_except("common_item", "item_list")) > 0)
        | (F.size(F.array_except("common_item", "item_transacted")) > 0)
        | (F.size(F.array_intersect("item_list", "item_transacted")) != F.col("n_common")))
    assert bad.count() == 0
