"""Golden cases for the merge, ranking and scoring operators on small built rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.operators import merge as M
from pitwall.operators import ranking as RK
from pitwall.operators import tables as TB
from pitwall.plans import state as S
from pitwall.plans.reports import dominance, yearly_trend

RESULT_COLS = "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, position int, points float"

# Two races of one season; driver n drives for team n.  Result 5 repeats
# (race 1, driver 1) and must lose to result 1.
GOLDEN = [
    (1, 1, 1, 1, 1, 25.0), (2, 1, 2, 2, 2, 18.0), (3, 1, 3, 3, 10, 0.5), (4, 1, 4, 4, 11, 0.0),
    (5, 1, 1, 1, 12, 0.0), (6, 2, 2, 2, 1, 25.0), (7, 2, 1, 1, 2, 18.0), (8, 2, 3, 3, None, 0.0),
    (9, 2, 4, 4, 11, 0.0),
]


@pytest.fixture()
def golden(spark):
    res = spark.createDataFrame(GOLDEN, RESULT_COLS)
    res = M.dedupe_by_key(res, ("race_id", "driver_id"), ("result_id",))
    races = spark.createDataFrame([(1, 2020, "Race one"), (2, 2020, "Race two")],
                                  "race_id bigint, race_year int, name string")
    drivers = spark.createDataFrame([(i, f"Driver {i}", "X") for i in range(1, 5)],
                                    "driver_id bigint, name string, nationality string")
    teams = spark.createDataFrame([(i, f"Team {i}") for i in range(1, 5)], "constructor_id bigint, name string")
    return res, races, drivers, teams


def test_dedupe_keeps_lowest_id(golden):
    res, *_ = golden
    assert res.count() == 8
    assert res.filter("race_id = 1 AND driver_id = 1").first().result_id == 1


def _race_results(golden):
    res, races, drivers, teams = golden
    rr = (res.join(races.select("race_id", "race_year"), "race_id")
          .join(drivers.select("driver_id", F.col("name").alias("driver_name"),
                               F.col("nationality").alias("driver_nationality")), "driver_id")
          .join(teams.select("constructor_id", F.col("name").alias("team")), "constructor_id"))
    return rr


def test_standings_ranks_and_half_points(golden):
    rr = _race_results(golden)
    assert rr.count() == 8
    d = {r.driver_name: (r.total_points, r.wins, r.rank) for r in S.driver_standings_from(rr).collect()}
    assert d == {"Driver 1": (43.0, 1, 1), "Driver 2": (43.0, 1, 1), "Driver 3": (0.5, 0, 2),
                 "Driver 4": (0.0, 0, 3)}
    t = {r.team: r.rank for r in S.constructor_standings_from(rr).collect()}
    assert t == {"Team 1": 1, "Team 2": 1, "Team 3": 3, "Team 4": 4}


def test_scoring_and_dominance(golden):
    res, races, drivers, teams = golden
    scored = S.scored_finishes(res, races, drivers, teams, per_delivery=False)
    assert scored.count() == 5
    d3 = scored.filter("driver_id = 3").first()
    assert (d3.points, d3.calculated_points) == (0, 1)
    top = {r.driver_name: (r.total_races, r.total_points, r.average_points)
           for r in dominance(scored, "driver_name", 2).collect()}
    assert top == {"Driver 1": (2, 19, 9.5), "Driver 2": (2, 19, 9.5)}
    trend = yearly_trend(scored, "driver_name", 2, 1).collect()
    assert sorted(r.driver_name for r in trend) == ["Driver 1", "Driver 2"]


def test_global_rank_matches_window_rank(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") % 37).cast("double"))
    got = {r.id: r.rk for r in RK.global_rank(df, "v", "rk", partitions=7).collect()}
    from pyspark.sql import Window
    want = {r.id: r.rk for r in df.withColumn("rk", F.rank().over(Window.orderBy(F.desc("v")))).collect()}
    assert got == want


def test_top_k_with_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9.0, 9.0, 8.0, 7.0, 7.0, 1.0])], "id int, v double")
    assert sorted(r.id for r in RK.top_k_with_ties(df, "v", 1).collect()) == [0, 1]
    assert sorted(r.id for r in RK.top_k_with_ties(df, "v", 4).collect()) == [0, 1, 2, 3, 4]


def test_upsert_all_null_keys_and_source_nulls(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k bigint, v string")
    out = sorted(M.upsert_all(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k, r.v))
    assert [tuple(r) for r in out] == [(1, "a"), (2, None), (3, "c"), (None, "m"), (None, "n")]


def test_upsert_columns_updates_only_listed(spark):
    target = spark.createDataFrame([(1, "a", "keep")], "k bigint, v string, w string")
    source = spark.createDataFrame([(1, "A"), (2, "B")], "k bigint, v string")
    out = M.upsert_columns(target, source, ["k"], update={"v": F.col("s.v")},
                           insert={"k": F.col("s.k"), "v": F.col("s.v")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", "keep"), (2, "B", None)]


def test_duplicate_source_keys_fail(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k bigint, v string")
    with pytest.raises(PySparkException):
        M.fail_on_duplicate_keys(df, ["k"]).collect()


def test_distinct_lines_give_distinct_rows_and_reject_conflicts(spark):
    ddl = "k bigint, v string, file_date string"
    rows = [(1, "a", "d1"), (1, "a", "d1"), (1, "b", "d2"), (2, None, "d1"), (2, None, "d1"), (None, "x", "d1"), (None, "y", "d1"), (None, "y", "d1")]
    got = M.distinct_lines(spark.createDataFrame(rows, ddl), ["k", "file_date"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(set(rows), key=str)
    with pytest.raises(PySparkException, match="several source rows for one key"):
        M.distinct_lines(spark.createDataFrame([*rows, (2, "z", "d1")], ddl), ["k", "file_date"]).collect()


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, 12), (2, None), (3, 5)], "id int, position int")
    kept = M.delete_where(df, F.col("position") > 10)
    assert sorted(r.id for r in kept.collect()) == [2, 3]


def test_table_upsert_moves_key_and_drops_emptied_partition(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.moved"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.createDataFrame([(1, 10, "x"), (2, 11, "y")], "qualify_id bigint, race_id bigint, q1 string")
    TB.upsert_into_table(first, name, ["qualify_id"], "race_id")
    moved = spark.createDataFrame([(2, 12, "z")], "qualify_id bigint, race_id bigint, q1 string")
    TB.upsert_into_table(moved, name, ["qualify_id"], "race_id")
    rows = sorted(tuple(r) for r in spark.table(name).select("qualify_id", "race_id", "q1").collect())
    assert rows == [(1, 10, "x"), (2, 12, "z")]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert parts == ["race_id=10", "race_id=12"]


def test_untouched_partitions_keep_their_files(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.files"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0)], "result_id bigint, race_id bigint, points float")
    TB.upsert_into_table(first, name, ["result_id", "race_id"], "race_id")
    before = {f for f in spark.table(name).inputFiles() if "race_id=1" in f}
    TB.upsert_into_table(spark.createDataFrame([(2, 2, 3.0)], "result_id bigint, race_id bigint, points float"),
                         name, ["result_id", "race_id"], "race_id")
    after = {f for f in spark.table(name).inputFiles() if "race_id=1" in f}
    assert before == after
    assert spark.table(name).filter("race_id = 2").first().points == 3.0


def test_rewrite_changed_partitions_delete_drops_empty(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.deletes"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.createDataFrame([(1, 1, 12), (2, 1, 13), (3, 2, 3), (4, 2, None)],
                                 "result_id bigint, race_id bigint, position int")
    TB.overwrite_table(rows, name, "race_id")
    TB.rewrite_changed_partitions(spark, name, "race_id", F.col("position") > 10, delete=True)
    assert sorted(r.result_id for r in spark.table(name).collect()) == [3, 4]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["race_id=2"]


def test_partition_overwrite_restores_session_mode(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.modes"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    TB.overwrite_table(spark.createDataFrame([(1, 1), (2, 2)], "v int, p int"), name, "p")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    TB.overwrite_partitions(spark.createDataFrame([(9, 1)], "v int, p int"), name, "p")
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(2, 2), (9, 1)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before


def test_read_partitions_takes_only_the_named_ones(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.named"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    TB.overwrite_table(spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None)], "v int, p int"), name, "p")
    wanted = spark.createDataFrame([(1,), (3,), (3,)], "p int")
    assert sorted(r.v for r in TB.read_partitions(spark.table(name), "p", wanted).collect()) == [1, 3]
    unnamed = spark.createDataFrame([(None,), (2,)], "p int")
    assert sorted(r.v for r in TB.read_partitions(spark.table(name), "p", unnamed).collect()) == [2, 4]


def test_partitions_are_dropped_in_several_statements(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.dropped"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    TB.overwrite_table(spark.range(7).selectExpr("id AS v", "id AS p"), name, "p")
    TB.drop_partitions(spark.range(2, 9).withColumnRenamed("id", "p"), name, "p", at_once=2)
    assert sorted(r.v for r in spark.table(name).collect()) == [0, 1]


def test_outlying_values_do_not_widen_what_is_read(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.ranges"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    TB.overwrite_table(spark.range(1000).selectExpr("id AS v", "id AS p"), name, "p")
    values = spark.createDataFrame([(3,), (990,), (995,), (999,)], "p bigint")
    near = spark.table(name).filter(TB._within(values, "p")).count()
    assert 4 <= near <= 20
    assert sorted(r.v for r in TB.read_partitions(spark.table(name), "p", values).collect()) == [3, 990, 995, 999]
    assert TB.read_partitions(spark.table(name), "p", values.filter("p < 0")).collect() == []


def test_large_season_is_written_by_several_tasks(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS op_tests")
    name = "op_tests.seasons"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    rows = spark.range(200_000).selectExpr("uuid() AS v", "if(id % 100 = 0, id % 7, 2000) AS race_year")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        TB.overwrite_table(rows, name, "race_year", large_partitions=True)
    finally:
        spark.conf.set(size, before)
    files = spark.table(name).groupBy("race_year").agg(F.countDistinct("_metadata.file_path").alias("files"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in files) == 200_000
    assert {r.race_year: r.files for r in files}[2000] > 3


def test_several_source_rows_for_one_key_fail_the_upsert(spark):
    ddl = "k bigint, v string"
    target, twice = spark.createDataFrame([(1, "a")], ddl), spark.createDataFrame([(1, "b"), (1, "c")], ddl)
    with pytest.raises(PySparkException):
        M.upsert_all(target, twice, ["k"]).collect()
    unnamed = spark.createDataFrame([(None, "b"), (None, "c")], ddl)
    assert M.upsert_all(target, unnamed, ["k"]).count() == 3
