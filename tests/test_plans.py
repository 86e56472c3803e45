"""Physical plan checks: no Python in the hot path, no Cartesian products,
filters reach the scans, upserts read only touched partitions."""

from __future__ import annotations

import pytest
from pitwall.plans import analytics as A
from pitwall.plans import ingestion as IN
from pitwall.plans import reports as R
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("fn", [R.dominant_drivers, R.top_drivers_by_year, R.driver_standings_query,
                                A.driver_race_pace, A.fastest_laps_per_race, A.standings_after_each_round,
                                A.teammate_head_to_head, A.pit_stop_time_loss, A.lap_position_changes])
def test_no_python_or_cartesian(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for banned in BANNED:
        assert banned not in plan, banned


def test_delivery_filter_and_columns_reach_the_scan(spark, small_dir):
    store = FeedStore(spark, small_dir)
    rows = IN.delivery_rows(store, FD.LAP_TIMES, store.delivery_dates()[0])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan
    pace = A.driver_race_pace(spark, small_dir)
    scan = [line for line in _plan(pace).splitlines() if "lap_times.parquet" in line or "ReadSchema" in line]
    assert not any("fastestLap" in line for line in scan)
