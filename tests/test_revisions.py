"""Revisions of standings: replayed up to any delivery they give the standings after it."""

from __future__ import annotations

from compare import assert_same_rows, spark_rows
from pitwall.plans import revisions as V
from pitwall.plans import state as S
from pitwall.sources.readers import FeedStore


def test_revisions_lead_to_the_standings(spark, odd_dir):
    store = FeedStore(spark, odd_dir)
    dates = store.delivery_dates()
    found = V.standings_revisions(spark, odd_dir).persist()
    assert found.columns == V.COLUMNS
    assert found.groupBy("file_date", *V.ENTRY).count().filter("count > 1").isEmpty()
    assert found.filter("old_rank is not null and new_rank is not null").count() > 0
    for file_date in (dates[0], dates[4], dates[-1]):
        results = S.race_results_state(store, file_date)
        want = V.standings(S.driver_standings_from(results), S.constructor_standings_from(results))
        assert_same_rows(V.published(found.filter(found.file_date <= file_date)), spark_rows(want))


def test_entries_come_change_and_go(spark):
    # made up: one entry without a name, one that leaves and returns
    ddl = "kind string, race_year int, name string, driver_nationality string, points double, wins bigint, rank int"
    day = lambda *rows: spark.createDataFrame([("driver", 2030, *r) for r in rows], ddl)
    days = [day((None, None, 5.0, 0, 2), ("Ana", "X", 9.0, 1, 1)), day((None, None, 5.0, 0, 1)), day((None, None, 5.0, 0, 1), ("Ana", "X", 9.0, 1, 1))]
    log = spark.createDataFrame([], V.REVISIONS_DDL)
    sizes = []
    for number, now in enumerate(days):
        new = V.revised(V.published(log), now, f"d{number}").select(V.COLUMNS)
        sizes.append(new.count())
        log = log.unionByName(new)
        assert_same_rows(V.published(log), spark_rows(now))
        assert V.revised(V.published(log), now, "again").isEmpty()
    assert sizes == [2, 2, 1]
