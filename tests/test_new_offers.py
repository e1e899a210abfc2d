"""Offers that the models' stored features lack: scored on a stream, and for mailing lists."""

from __future__ import annotations

import pytest
from offerlens.plans.features import feature_inputs, feature_table
from offerlens.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, str(data_root / "sf0.01"))


def test_candidates_change_no_feature(tables):
    inputs = feature_inputs(tables)
    table = feature_table(tables, inputs=inputs)
    some = inputs.enriched.filter("id % 3 = 0")
    described = feature_table(tables, inputs=inputs, candidates=some)
    assert described.count() == some.count()
    assert described.exceptAll(table).isEmpty()
