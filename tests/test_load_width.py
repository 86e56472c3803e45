"""Loads and reads of tables partitioned by race: few folders, shared among tasks, listed in few, shuffled once."""

from __future__ import annotations

import contextlib
import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from pitwall.operators import merge as M
from pitwall.operators import tables as TB
from pitwall.plans import analytics as A
from pitwall.plans import corrections as C
from pitwall.plans import ingestion as IN
from pitwall.plans import state as S
from pitwall.plans.layers import Layers
from pitwall.plans.stored import register_stored_tables
from pitwall.session import run_together
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BATCH = "raceId long, v int"


def _writing_tasks(table) -> int:
    return table.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()


@contextlib.contextmanager
def _setting(spark, name, value):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def test_first_results_load_is_shared_among_tasks(spark, small_dir):
    store, layers = FeedStore(spark, small_dir), Layers.fresh(spark, "test-width")
    IN.ingest_feed(layers, store, FD.RESULTS, store.delivery_dates()[0])
    assert _writing_tasks(spark.table(layers.processed("results"))) == TB.write_tasks(spark)


def test_stored_results_to_correct_are_shared_among_tasks(spark, small_dir):
    _, name = C._stored_results(spark, small_dir)
    assert _writing_tasks(spark.table(name)) == TB.write_tasks(spark)


def _folders(spark, name):
    return sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())


def test_folders_of_a_fact_table_do_not_grow_with_every_race(spark):
    layers = Layers.fresh(spark, "test-ranges")
    name = layers.processed("results")
    load = lambda rows, value: TB.upsert_into_table(TB.with_race_range(rows.selectExpr("id AS race_id", f"{value} AS position")), name,
                                                    ["race_id"], TB.race_partition(spark, name), partition_follows_key=True)
    load(spark.range(2500), 1)
    assert _folders(spark, name) == ["race_id_from=0", "race_id_from=1000", "race_id_from=2000"]
    others = [f for f in spark.table(name).inputFiles() if "race_id_from=1000" not in f]
    load(spark.range(1200, 1201), 2)
    assert set(others) < set(spark.table(name).inputFiles())
    assert spark.table(name).filter("position = 2").select("race_id").collect() == [(1200,)]
    assert spark.table(name).count() == 2500


def test_a_range_of_races_is_written_in_few_files(spark):
    name = Layers.fresh(spark, "test-files").processed("results")
    with _setting(spark, "spark.sql.shuffle.partitions", "40"):
        TB.overwrite_table(TB.with_race_range(spark.range(3000).withColumnRenamed("id", "race_id")), name, TB.RACE_RANGE)
    assert len(spark.table(name).inputFiles()) == 12
    assert _writing_tasks(spark.table(name)) == 12


def test_a_delivery_is_merged_with_one_shuffle_of_the_table(spark):
    """Also where the delivery cannot be broadcast."""
    rows = lambda *found: TB.with_race_range(spark.createDataFrame(found, "race_id long, lap int, v string"))
    target = rows((1, 1, "old"), (1, 2, "old"), (1001, 1, "old"), (None, 1, "old"), (1, None, "old"))
    source = rows((1, 1, "new"), (1001, 2, "new"), (None, 1, "new"), (None, 1, "new"))
    merge = lambda sent: M.upsert_all_dealt(target, sent, ["race_id", "lap"], TB._dealt_by_race, (TB.RACE_RANGE, TB._TASK))
    with _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        merged = merge(source)
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert sorted(map(str, merged.collect())) == sorted(map(str, M.upsert_all(target, source, ["race_id", "lap"]).collect()))
    with pytest.raises(Exception, match="several source rows for one key"):
        merge(source.unionByName(rows((1, 1, "newer")))).collect()


def test_tables_stored_with_a_folder_for_each_race_take_further_loads(spark, small_dir):
    store, layers = FeedStore(spark, small_dir), Layers.fresh(spark, "test-older")
    first, second = store.delivery_dates()[:2]
    TB.overwrite_table(IN.delivery_rows(store, FD.RESULTS, first), layers.processed("results"), "race_id")
    again = Layers(spark, layers.root, "older_raw", "older_processed", "older_presentation")
    again.create()
    register_stored_tables(again)
    IN.ingest_feed(again, store, FD.RESULTS, second)
    fresh = Layers.fresh(spark, "test-newer")
    expected = IN.load_feed_deliveries(fresh, store, FD.RESULTS, second).drop("ingestion_date")
    found = IN.processed_table(again, FD.RESULTS).drop("ingestion_date")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert "race_id=1" in _folders(spark, again.processed("results"))


def test_partitions_are_overwritten_side_by_side(spark):
    """Each write replaces only its own partitions, whichever ends first, and the session is left as it was."""
    layers, mode = Layers.fresh(spark, "test-together"), "spark.sql.sources.partitionOverwriteMode"
    rows = lambda n, v: spark.range(n).selectExpr("id", f"{v} AS v", "id AS p")
    names = [layers.processed(f"t{i}") for i in range(4)]
    for name in names:
        TB.overwrite_table(rows(5, 1), name, "p")
    before, both = spark.conf.get(mode), threading.Barrier(2)
    with TB.dynamic_partition_overwrite(spark):
        run_together(spark, *[partial(TB.overwrite_partitions, rows(i + 1, 2), name, "p") for i, name in enumerate(names)])
    assert spark.conf.get(mode) == before
    assert [spark.table(name).filter("v = 2").count() for name in names] == [1, 2, 3, 4]
    assert [spark.table(name).count() for name in names] == [5] * 4

    def meet():
        with TB.dynamic_partition_overwrite(spark):
            both.wait(timeout=30)  # fails if one waits for the other
    run_together(spark, meet, meet)


def test_feeds_load_together_and_a_failing_one_leaves_the_others(spark, small_dir, monkeypatch):
    store, layers, load, both = FeedStore(spark, small_dir), Layers.fresh(spark, "test-failing"), IN.ingest_feed, threading.Barrier(2)

    def failing(layers, store, feed, *args):
        if feed in (FD.CIRCUITS, FD.DRIVERS):
            both.wait(timeout=60)  # fails if one is loaded after the other
        if feed is FD.CIRCUITS:
            raise ValueError("made up for the test")
        load(layers, store, feed, *args)
    monkeypatch.setattr(IN, "ingest_feed", failing)
    with pytest.raises(RuntimeError, match="circuits"):
        IN.ingest_delivery_into(layers, store, store.delivery_dates()[0])
    assert not TB.table_exists(spark, layers.processed("circuits"))
    assert all(spark.table(layers.processed(feed.table)).count() > 0 for feed in FD.ALL_FEEDS if feed is not FD.CIRCUITS)


def test_folders_are_listed_in_few_tasks_unless_set(spark):
    with _setting(spark, LISTING, None):
        Layers.fresh(spark, "test-listing")
        assert int(spark.conf.get(LISTING)) == 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING, "7")
        Layers.fresh(spark, "test-listing")
        assert spark.conf.get(LISTING) == "7"


def test_laps_are_shuffled_once(spark, small_dir):
    """One shuffle for the laps and one for the pit stops, also where neither can be broadcast."""
    with _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = A.lap_time_consistency(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_latest_laps_are_found_with_one_sort(spark, small_dir):
    """A task holds its laps once, not once for repeated lines, once for conflicts and once for deliveries."""
    plan = S.fact_state(FeedStore(spark, small_dir), FD.LAP_TIMES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    assert "Aggregate" not in plan
