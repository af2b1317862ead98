"""Intermediate tables go under the folder the session names for checkpoints."""

from __future__ import annotations

import re

from saaspulse.plans.model import Model
from saaspulse.session import shared_dir
from tests.conftest import data_dir


def _plain(path: str) -> str:
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def test_materialized_tables_live_under_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = shared_dir(spark)
    if configured:
        assert _plain(root) == _plain(configured)
    m = Model.from_folder(spark, data_dir("sf0.001")).materialize("user_weeks")
    paths = m.user_weeks.inputFiles()
    assert paths and all(_plain(p).startswith(_plain(root) + "/saaspulse/model/") for p in paths)
    assert m.user_weeks.count() == Model.from_folder(spark, data_dir("sf0.001")).user_weeks.count()
