"""Catalog objects, reports on eras with rows, and the order of sorted results."""

from __future__ import annotations
from pitwall.plans import reports as R
from pitwall.plans.state import State


def test_eras_apply_their_own_minimum(spark):
    # made up: finishes as (driver, first year, last year, finishes a year, score)
    careers = [("both", 2001, 2020, 6, 5), ("early", 1995, 2010, 5, 8), ("split", 2006, 2015, 9, 10), ("edge", 2011, 2011, 50, 1)]
    scored = spark.createDataFrame([(name, year, score) for name, first, last, n, score in careers for year in range(first, last + 1) for _ in range(n)],
                                   "driver_name string, race_year int, calculated_points int")
    got = R.dominance_by_era(scored, "driver_name", 50, R.DRIVER_ERAS).collect()
    assert sorted(map(tuple, got)) == [(2001, 2010, "both", 60, 300, 5.0), (2001, 2010, "early", 50, 400, 8.0),
                                       (2011, 2020, "both", 60, 300, 5.0), (2011, 2020, "edge", 50, 50, 1.0)]
