"""Ratings, the top-ten model and the approximate aggregates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans import analytics as A
from pitwall.plans import model as MD
from pitwall.plans.state import State


def _brute_force_pagerank(places, damping=0.85):
    ids = sorted({d for _, d, _ in places})
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    races = {}
    for race, driver, place in places:
        races.setdefault(race, []).append((driver, place))
    for entries in races.values():
        for u, pu in entries:
            for v, pv in entries:
                if pu > pv:
                    w[ix[u], ix[v]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(10000):
        share = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0)
        new = (1 - damping) / n + damping * (share @ w + s[out == 0].sum() / n)
        if np.abs(new - s).sum() < 1e-14:
            s = new
            break
        s = new
    return {d: s[ix[d]] for d in ids}


@pytest.fixture(scope="module")
def mid_dir(small_dir):
    import os
    return os.path.join(os.path.dirname(small_dir), "sf0.01")


def test_model_beats_chance_on_held_out_seasons(spark, mid_dir):
    st = State(spark, mid_dir)
    assert MD.held_out_auc(st.results(), st.races(), 2015) > 0.7


def test_model_scores_upcoming_races(spark, mid_dir):
    scored = MD.top_ten_finish_model(spark, mid_dir)
    st = State(spark, mid_dir)
    raced = st.results().select("race_id").distinct()
    assert scored.join(raced, "race_id", "left_semi").count() == 0
    p = scored.agg(F.min("top_ten_probability"), F.max("top_ten_probability")).first()
    assert p[0] is None or (0.0 <= p[0] <= p[1] <= 1.0)


def test_approx_distinct_within_bounds(spark, odd_dir):
    st = State(spark, odd_dir)
    exact = {r.race_year: r.n for r in st.results().join(st.races().select("race_id", "race_year"), "race_id")
             .groupBy("race_year").agg(F.count_distinct("driver_id").alias("n")).collect()}
    est = {r.race_year: r.drivers_estimate for r in A.approx_distinct_drivers_per_season(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert est[year] == n if n < 100 else abs(est[year] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    st = State(spark, odd_dir)
    laps = st.lap_times().join(st.races().select("race_id", "circuit_id"), "race_id")
    got = {r.circuit_id: r for r in A.approx_lap_time_quantiles(spark, odd_dir).collect()}
    for circuit_id, rows in laps.groupBy("circuit_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("v")) \
            .collect():
        values = rows
        n = len(values)
        assert got[circuit_id].laps == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[circuit_id][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
