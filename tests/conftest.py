"""Shared fixtures: a local Spark session and the folders holding the test tables.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from offerlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A folder of its own per run: models and tables stored by earlier code are never reused.
    return build_session("local[8]", app_name="offerlens-tests", shuffle_partitions=8,
                         extra_conf={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
