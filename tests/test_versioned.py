"""Versioned tables, on made-up records of tyre sets: which car has which set, its compound, and laps run on it."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.history.drivers import create_driver_table, merge_driver_day
from pitwall.history.versioned import VersionedTable, VersionError
from pitwall.session import new_run_dir

TYRES = "car int, set_no int, compound string, laps int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def after_session(spark, table, *sets):
    """Laps add up on known sets; new sets come in as they are."""
    source = spark.createDataFrame(list(sets), TYRES)
    return table.merge(source, update={"laps": F.col("t.laps") + F.col("s.laps")}, insert={c: F.col(f"s.{c}") for c in source.columns})


@pytest.fixture(scope="module")
def tyres(spark):
    table = VersionedTable(spark, new_run_dir(spark, "tyres"), keys=["car", "set_no"]).create(TYRES)
    after_session(spark, table, (44, 1, "soft", 5), (44, 2, "hard", 0), (63, 1, "soft", 7), (None, 1, "test", 3), (None, 1, "test", 3))
    after_session(spark, table, (44, 1, None, 12), (None, 1, "test", 4), (16, 1, "soft", 2))
    table.delete((F.col("laps") > 6) & (F.col("compound") == "soft"))
    return table


def test_every_version_can_be_read(spark, tyres):
    unnamed = [(None, 1, "test", 3)] * 2
    first = [(44, 1, "soft", 5), (44, 2, "hard", 0), (63, 1, "soft", 7), *unnamed]
    second = [(16, 1, "soft", 2), (44, 1, "soft", 17), (44, 2, "hard", 0), (63, 1, "soft", 7), *unnamed, (None, 1, "test", 4)]
    third = [r for r in second if r[:2] not in ((44, 1), (63, 1))]
    again = VersionedTable.open(spark, tyres.root)
    for version, want in enumerate(([], first, second, third)):
        assert rows(again.read_version(version)) == sorted(want, key=str)
    history = again.history().collect()
    assert [(h.version, h.operation, h.row_count) for h in history] == [
        (0, "CREATE TABLE", 0), (1, "MERGE", 5), (2, "MERGE", 7), (3, "DELETE", 5)]
    assert rows(again.read_timestamp(history[1].committed_at)) == sorted(first, key=str)
    for missing in (lambda: again.read_version(4), lambda: again.read_timestamp(history[0].committed_at.replace(year=1999))):
        with pytest.raises(VersionError):
            missing()


def test_failed_merge_changes_nothing(spark, tyres):
    before = rows(tyres.read())
    with pytest.raises(PySparkException):
        after_session(spark, tyres, (44, 2, "hard", 1), (44, 2, "hard", 2))
    assert tyres.version() == 3 and rows(tyres.read()) == before


def test_restore_then_expire(spark):
    table = VersionedTable(spark, new_run_dir(spark, "tyres"), keys=["car", "set_no"]).create(TYRES)
    after_session(spark, table, (4, 1, "only-in-version-1", 1), (4, 2, "soft", 1), (None, 9, "soft", 1))
    table.delete(F.col("set_no") != 2)
    table.merge(spark.createDataFrame([(4, 2, "hard", 5)], TYRES), {"compound": F.col("s.compound"), "laps": F.col("s.laps")}, {})
    table.insert_missing_from(1)
    assert rows(table.read()) == [(4, 1, "only-in-version-1", 1), (4, 2, "hard", 5), (None, 9, "soft", 1)]
    table.delete(F.col("set_no") == 1)

    reader, current = VersionedTable.open(spark, table.root), rows(table.read())
    last = table.history().collect()[-1].committed_at
    for _ in range(2):  # the second time changes nothing
        table.expire_before(last)
        files = sorted(os.path.join(folder, name) for folder, _, names in os.walk(table.root.removeprefix("file:")) for name in names)
        assert rows(reader.readable_versions()) == [(v, v == 5, 2 if v == 5 else None) for v in range(6)]
        assert rows(reader.read()) == current
        with pytest.raises(VersionError):
            reader.read_version(4)
    stored = spark.read.option("recursiveFileLookup", True).schema("compound string").parquet(
        *[f for f in files if "/changes-" in f and f.endswith(".parquet")])
    assert {r.compound for r in stored.collect()} == {"hard", "soft"}
    after_session(spark, table, (5, 5, "soft", 0))
    assert len(rows(reader.read())) == 3


def test_stop_before_files_are_freed(spark, monkeypatch):
    table = VersionedTable.adopt(spark, spark.createDataFrame([(1, 1, "old", 0)], TYRES), new_run_dir(spark, "tyres"), keys=["car"])
    assert table.history().first().operation == "CONVERT"
    table.delete(F.col("compound") == "old")
    folder = table._meta().changes_path
    write = table._write_meta

    def stop(*args):
        write(*args)
        raise InterruptedError
    monkeypatch.setattr(table, "_write_meta", stop)
    with pytest.raises(InterruptedError):
        table.expire(retention_hours=0)
    again = VersionedTable.open(spark, table.root)
    assert rows(again.read()) == [] and spark.read.parquet(folder).count() == 2
    again.expire(retention_hours=0)
    assert rows(again.read()) == [] and spark.read.parquet(folder).count() == 0


def test_table_without_a_key_keeps_every_copy(spark):
    log = VersionedTable(spark, new_run_dir(spark, "tyre-log")).create(TYRES)
    used = spark.createDataFrame([(1, 1, "soft", 3), (1, 1, "soft", 3), (2, 1, None, None)], TYRES)
    log.append(used)
    log.append(used.toDF("a", "b", "c", "d").filter("a = 1"))
    assert log.read().count() == 5
    log.delete(F.col("car") == 1)
    log.insert_missing_from(1)
    assert rows(log.read()) == rows(used)


def test_driver_records_are_stamped(spark):
    # made up: one renamed driver, one new one, one without an id
    table = create_driver_table(spark, new_run_dir(spark, "drivers"))
    day = lambda *people: spark.createDataFrame(list(people), "driverId bigint, forename string, surname string").withColumn("dob", F.lit(None).cast("date"))
    merge_driver_day(table, day((1, "Ana", "Old"), (2, "Bo", None)), "2030-01-01")
    merge_driver_day(table, day((1, "Ana", "New"), (3, "Cy", "Fox"), (None, "No", "Id")), "2030-01-02")
    got = {r.driverId: (r.surname, str(r.createdDate), str(r.updatedDate)) for r in table.read().collect()}
    assert got == {1: ("New", "2030-01-01", "2030-01-02"), 2: (None, "2030-01-01", "None"), 3: ("Fox", "2030-01-02", "None"),
                   None: ("Id", "2030-01-02", "None")}
