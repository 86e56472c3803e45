"""Incremental table jobs against the state computed in one pass over all deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from pitwall.plans import ingestion as IN
from pitwall.plans import state as S
from pitwall.plans.layers import Layers
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore

TIME_COLUMNS = {"ingestion_date", "created_date", "updated_date"}


def _same(got, expected):
    assert got.columns == expected.columns
    cols = [c for c in expected.columns if c not in TIME_COLUMNS]
    assert_same_rows(got, spark_rows(expected, cols), cols)


@pytest.mark.parametrize("feed", [FD.RESULTS, FD.PIT_STOPS, FD.LAP_TIMES, FD.QUALIFYING])
def test_fact_loads_equal_state(spark, small_dir, feed):
    store = FeedStore(spark, small_dir)
    layers = Layers.fresh(spark, "test-facts")
    got = IN.load_feed_deliveries(layers, store, feed)
    _same(got, S.fact_state(store, feed))


@pytest.mark.parametrize("feed", [FD.CIRCUITS, FD.RACES, FD.CONSTRUCTORS, FD.DRIVERS])
def test_dimension_loads(spark, odd_dir, feed):
    store = FeedStore(spark, odd_dir)
    layers = Layers.fresh(spark, "test-dims")
    latest = store.latest_delivery()
    IN.ingest_feed(layers, store, feed, latest)
    got = IN.processed_table(layers, feed)
    assert got.count() == store.delivery(feed, latest).count()
    _same(got, S.dimension_state(store, feed))


def test_bad_start_times_are_null(spark, odd_dir):
    races = S.dimension_state(FeedStore(spark, odd_dir), FD.RACES)
    raw = FeedStore(spark, odd_dir).delivery(FD.RACES, FeedStore(spark, odd_dir).latest_delivery())
    joined = races.join(raw.select(F.col("raceId").alias("race_id"), "time"), "race_id")
    bad = joined.filter(~F.coalesce(F.col("time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"),
                                    F.lit(False)))
    assert bad.filter(F.col("race_timestamp").isNotNull()).count() == 0
    good = joined.filter(F.col("time") == "14:00:00").first()
    if good is not None:
        assert good.race_timestamp.hour == 14


def test_replaying_a_delivery_changes_only_load_times(spark, small_dir):
    store = FeedStore(spark, small_dir)
    layers = Layers.fresh(spark, "test-replay")
    first = store.delivery_dates()[0]
    IN.ingest_feed(layers, store, FD.RESULTS, first)
    before = spark_rows(IN.processed_table(layers, FD.RESULTS).drop("ingestion_date"))
    IN.ingest_feed(layers, store, FD.RESULTS, first)
    after = IN.processed_table(layers, FD.RESULTS).drop("ingestion_date")
    assert_same_rows(after, before)


def test_replace_races_equals_drop_and_append(spark, small_dir):
    store = FeedStore(spark, small_dir)
    replaced = IN.replace_races(Layers.fresh(spark, "test-replace"), store)
    appended = IN.replace_races(Layers.fresh(spark, "test-append"), store, drop_then_append=True)
    cols = [c for c in IN.REPLACE_RACES_COLUMNS if c != "ingestion_date"]
    assert_same_rows(appended, spark_rows(replaced, cols), cols)


def test_ingest_delivery_reports_eight_tables(spark, small_dir):
    got = IN.ingest_delivery(spark, small_dir)
    rows = {r.table_name: (r.row_count, r.rows_written_by_delivery) for r in got.collect()}
    assert set(rows) == {f.table for f in FD.ALL_FEEDS}
    store = FeedStore(spark, small_dir)
    assert rows["results"][0] == S.fact_state(store, FD.RESULTS).count()
    assert rows["races"][0] == rows["races"][1]
