"""Continuing on stored tables with a catalog that does not know them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pitwall.operators import tables as TB
from pitwall.plans import reports as R
from pitwall.plans import stored
from pitwall.plans.layers import Layers
from pitwall.session import run_suffix


def test_unknown_delivery_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError):
        stored.continue_stored_load(spark, odd_dir, "1900-01-01")


def test_published_reports_equal_the_reports(spark, odd_dir):
    published = stored.publish_reports(spark, odd_dir)
    wanted = R.ranked_teams(spark, odd_dir).select("team_name", "total_races", "total_points", "team_rank")
    got = published.filter("report = 'ranked_teams'").selectExpr("name team_name", "total_races", "total_points", "rank team_rank")
    assert wanted.count() > 0
    assert_same_rows(got, spark_rows(wanted))


def _as_new_process(layers: Layers) -> Layers:
    """The same storage under databases that know none of its tables."""
    suffix = run_suffix()
    fresh = Layers(layers.spark, layers.root, f"raw_{suffix}", f"processed_{suffix}", f"presentation_{suffix}")
    fresh.create()
    stored.register_stored_tables(fresh)
    return fresh


def test_removed_rows_stay_away_in_later_processes(spark):
    first = Layers.fresh(spark, "removed")
    ddl = "qualify_id bigint, q1 string, race_id bigint"
    load = lambda layers, rows: TB.upsert_into_table(spark.createDataFrame(rows, ddl), layers.processed("qualifying"), ["qualify_id"], "race_id")
    load(first, [(1, "x", 10), (2, "y", 11)])
    load(_as_new_process(first), [(2, "z", 12)])
    third = _as_new_process(first).processed("qualifying")
    assert sorted(map(tuple, spark.table(third).collect())) == [(1, "x", 10), (2, "z", 12)]
    TB.rewrite_changed_partitions(spark, third, "race_id", F.col("q1") == "x", delete=True)
    fourth = _as_new_process(first).processed("qualifying")
    assert list(map(tuple, spark.table(fourth).collect())) == [(2, "z", 12)]
    TB.drop_partitions_append(spark.createDataFrame([(3, "new", 12)], ddl), fourth, "race_id")
    assert list(map(tuple, spark.table(_as_new_process(first).processed("qualifying")).collect())) == [(3, "new", 12)]
