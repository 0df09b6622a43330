"""Station history and the outcomes of the app's answers, against their laws and plain replays."""

import pandas as pd
import pytest

from dockflow.jobs import batch
from dockflow.operators.feed import dedupe_status_reports
from dockflow.session import saved
from dockflow.sources import tables as tb


@pytest.fixture(scope="module")
def answers(spark, sf001):
    return saved(batch.answers_as_known(spark, sf001), "answers")


def test_history_rebuilds_every_snapshot(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        snapshots, history = tb.read_table(spark, root, "station_snapshots").distinct(), batch.station_history(spark, root)
        dates = snapshots.select("snapshot_date").distinct()
        rebuilt = history.join(dates, (history.valid_from <= dates.snapshot_date) & (
            history.valid_to.isNull() | (history.valid_to > dates.snapshot_date))).select(snapshots.columns)
        assert rebuilt.count() == snapshots.count() > 0
        assert rebuilt.exceptAll(snapshots).isEmpty()
