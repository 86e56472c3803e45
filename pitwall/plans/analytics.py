"""Race analytics over the processed tables: laps, pit stops, qualifying, careers.

Every query reads the tables as they stand after the last delivery (see
``pitwall.plans.state``).  Groupings are keyed by race (plus driver or team),
so no group grows with the size of the data set: one driver taking part in
every race makes many groups, not one large one.  Aggregates with a fixed
buffer combine map-side before the shuffle.

Each ``*_SQL`` constant states the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lower_median
from pitwall.plans.state import State
from pitwall.plans.state_sql import (LATEST_CIRCUITS_SQL, LATEST_CONSTRUCTORS_SQL, LATEST_DRIVERS_SQL,
                                     LATEST_RACES_SQL, PROCESSED_LAP_TIMES_SQL, PROCESSED_PIT_STOPS_SQL,
                                     PROCESSED_QUALIFYING_SQL, PROCESSED_RESULTS_SQL)

DEFAULT_SEASON = 2019


def circuits_with_races(spark: SparkSession, source_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Every circuit with the races it hosted in ``season``; circuits with none keep one NULL row."""
    st = State(spark, source_dir)
    races = (st.races().filter(F.col("race_year") == F.lit(season))
             .select("circuit_id", "race_id", F.col("name").alias("race_name"), "round"))
    circuits = st.circuits().select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    return circuits.join(races, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round")


def fastest_laps_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest lap(s) of every race, with race and driver names."""
    st = State(spark, source_dir)
    laps = st.lap_times()
    best = laps.withColumn("_best", F.min("milliseconds").over(Window.partitionBy("race_id")))
    fastest = best.filter(F.col("milliseconds") == F.col("_best"))
    races = st.races().select("race_id", "race_year", F.col("name").alias("race_name"))
    drivers = st.drivers().select("driver_id", F.col("name").alias("driver_name"))
    return (fastest.join(races, "race_id", "left").join(drivers, "driver_id", "left")
            .select("race_id", "race_year", "race_name", "driver_id", "driver_name", "lap", "milliseconds", "time"))


def driver_race_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and race: laps timed, best, mean, lower-median and total lap time."""
    laps = State(spark, source_dir).lap_times()
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"), lower_median("milliseconds").cast("int").alias("median_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"))


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and race: stops, total and longest pit time, lap of the first stop."""
    stops = State(spark, source_dir).pit_stops()
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"), F.min("lap").alias("first_stop_lap"))


def qualifying_to_finish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying position against finishing position per car and race."""
    st = State(spark, source_dir)
    q = st.qualifying().select("qualify_id", "race_id", "driver_id", F.col("position").alias("quali_position"))
    r = st.results().select("result_id", "race_id", "driver_id", F.col("position").alias("finish_position"))
    return (q.join(r, ["race_id", "driver_id"], "inner")
            .select("qualify_id", "result_id", "race_id", "driver_id", "quali_position", "finish_position",
                    (F.col("quali_position") - F.col("finish_position")).alias("places_gained")))


def driver_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career totals per driver: starts, wins, podiums, points, first and last season."""
    st = State(spark, source_dir)
    res = st.results().join(st.races().select("race_id", "race_year"), "race_id", "inner")
    agg = res.groupBy("driver_id").agg(
        F.count_distinct("race_id").alias("starts"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"))
    drivers = st.drivers().select("driver_id", F.col("name").alias("driver_name"))
    return agg.join(drivers, "driver_id", "left").select(
        "driver_id", "driver_name", "starts", "wins", "podiums", "total_points", "first_season", "last_season")


def circuit_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per circuit, the driver(s) with the most wins there."""
    st = State(spark, source_dir)
    drivers = st.drivers().select("driver_id", F.col("name").alias("driver_name"))
    wins = (st.results().filter(F.col("position") == 1).select("race_id", "driver_id")
            .join(st.races().select("race_id", "circuit_id"), "race_id", "inner")
            .join(drivers.select("driver_id"), "driver_id", "left_semi")
            .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins")))
    top = wins.withColumn("_max", F.max("wins").over(Window.partitionBy("circuit_id"))) \
        .filter(F.col("wins") == F.col("_max"))
    circuits = st.circuits().select("circuit_id", F.col("name").alias("circuit_name"))
    return (top.join(circuits, "circuit_id", "left").join(drivers, "driver_id", "left")
            .select("circuit_id", "circuit_name", "driver_id", "driver_name", "wins"))


def standings_after_each_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running championship points of every driver after each race of a season.

    A driver appears for every race of the season from the first one with a
    result of theirs.  Adaptive execution splits seasons that are large.
    """
    st = State(spark, source_dir)
    races = st.races().select("race_id", "race_year", "round")
    scored = (st.results().select("race_id", "driver_id", "points")
              .join(races, "race_id", "inner")
              .groupBy("race_year", "round", "race_id", "driver_id")
              .agg(F.sum(F.col("points").cast("double")).alias("race_points")))
    entrants = scored.groupBy("race_year", "driver_id").agg(F.min("round").alias("first_round"))
    grid = (entrants.join(races, "race_year", "inner").filter(F.col("round") >= F.col("first_round"))
            .select("race_year", "round", "race_id", "driver_id"))
    per_race = grid.join(scored.select("race_id", "driver_id", "race_points"), ["race_id", "driver_id"], "left")
    running = Window.partitionBy("race_year", "driver_id").orderBy("round") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = per_race.withColumn("points_to_date", F.sum(F.coalesce("race_points", F.lit(0.0))).over(running))
    place = Window.partitionBy("race_id").orderBy(F.desc("points_to_date"))
    return to_date.select("race_id", "driver_id", "race_year", "round", "points_to_date",
                          F.dense_rank().over(place).cast("int").alias("position_to_date"))


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and pair of team-mates: shared races and who finished ahead how often.

    Pairs come from a join of a team's cars within one race, a group bounded
    by the size of a starting grid.
    """
    st = State(spark, source_dir)
    cars = (st.results().groupBy("race_id", "constructor_id", "driver_id")
            .agg(F.min("position_order").alias("order"))
            .join(st.races().select("race_id", "race_year"), "race_id", "inner"))
    a = cars.select("race_id", "race_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("order").alias("order_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("order").alias("order_b"))
    pairs = a.join(b, ["race_id", "constructor_id"], "inner").filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
        F.count_if(F.col("order_b") < F.col("order_a")).alias("b_ahead"))


def lap_position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and race: places won and lost between consecutive laps, laps led."""
    laps = State(spark, source_dir).lap_times().select("race_id", "driver_id", "lap", "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = laps.withColumn("_prev_lap", F.lag("lap").over(w)).withColumn("_prev_pos", F.lag("position").over(w))
    pair = (F.col("_prev_lap") == F.col("lap") - 1) & F.col("_prev_pos").isNotNull() & F.col("position").isNotNull()
    delta = F.when(pair, F.col("_prev_pos") - F.col("position"))
    return prev.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.greatest(delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_lost"),
        F.count_if(F.col("position") == 1).alias("laps_led"))


def grid_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each starting slot converts into a win or a podium."""
    res = State(spark, source_dir).results()
    agg = res.groupBy("grid").agg(F.count(F.lit(1)).alias("starts"),
                                  F.count_if(F.col("position") == 1).alias("wins"),
                                  F.count_if(F.col("position") <= 3).alias("podiums"))
    return agg.withColumns({"win_rate": F.col("wins") / F.col("starts"),
                            "podium_rate": F.col("podiums") / F.col("starts")})


def team_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and team: cars entered, not classified, retired, and the retirement rate."""
    st = State(spark, source_dir)
    res = st.results().join(st.races().select("race_id", "race_year"), "race_id", "inner")
    agg = res.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("not_classified"),
        F.count_if(F.col("position_text") == "R").alias("retirements"))
    return agg.withColumn("retirement_rate", F.col("retirements") / F.col("entries"))


def race_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every results row with position 1, with race, driver, team, start slot and time."""
    st = State(spark, source_dir)
    wins = st.results().filter(F.col("position") == 1)
    races = st.races().select("race_id", "race_year", F.col("name").alias("race_name"))
    drivers = st.drivers().select("driver_id", F.col("name").alias("driver_name"))
    teams = st.constructors().select("constructor_id", F.col("name").alias("team"))
    return (wins.join(races, "race_id", "left").join(drivers, "driver_id", "left")
            .join(teams, "constructor_id", "left")
            .select("result_id", "race_id", "race_year", "race_name", "driver_id", "driver_name", "team", "grid",
                    F.col("time").alias("race_time"), "milliseconds"))


def pit_stop_time_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time each pit stop cost on its lap against the driver's lower-median lap of the race."""
    st = State(spark, source_dir)
    laps = st.lap_times().select("race_id", "driver_id", "lap", "milliseconds")
    typical = laps.groupBy("race_id", "driver_id").agg(lower_median("milliseconds").cast("int").alias("median_ms"))
    stops = st.pit_stops().select("race_id", "driver_id", "stop", "lap", F.col("milliseconds").alias("stop_ms"))
    out = (stops.join(laps.withColumnRenamed("milliseconds", "pit_lap_ms"), ["race_id", "driver_id", "lap"], "left")
           .join(typical, ["race_id", "driver_id"], "left"))
    return out.select("race_id", "driver_id", "stop", "lap", "pit_lap_ms", "median_ms",
                      (F.col("pit_lap_ms") - F.col("median_ms")).cast("int").alias("loss_ms"), "stop_ms")


def approx_distinct_drivers_per_season(spark: SparkSession, source_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct drivers per season from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is below 1%; small counts
    are held exactly by the sketch.  Sketches merge across partitions, so the
    aggregate combines map-side like a count.
    """
    st = State(spark, source_dir)
    res = st.results().select("race_id", "driver_id").join(st.races().select("race_id", "race_year"),
                                                            "race_id", "inner")
    return res.groupBy("race_year").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k))).cast("bigint").alias("drivers_estimate"))


def approx_lap_time_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    circuit with a great many laps is summarised in parallel; rank error is
    at most ``laps / accuracy``.
    """
    st = State(spark, source_dir)
    laps = st.lap_times().select("race_id", "milliseconds").join(
        st.races().select("race_id", "circuit_id"), "race_id", "inner")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
            .select("circuit_id", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")))


# ------------------------------------------------------------------ reference SQL

CIRCUITS_WITH_RACES_SQL = f"""
WITH c AS ({LATEST_CIRCUITS_SQL}), r AS ({LATEST_RACES_SQL})
SELECT c.circuit_id, c.name AS circuit_name, c.location, c.country, r.race_id, r.name AS race_name, r.round
FROM c LEFT JOIN r ON c.circuit_id = r.circuit_id AND r.race_year = {DEFAULT_SEASON}
"""

FASTEST_LAPS_PER_RACE_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}), r AS ({LATEST_RACES_SQL}), d AS ({LATEST_DRIVERS_SQL}),
b AS (SELECT *, min(milliseconds) OVER (PARTITION BY race_id) AS best FROM l)
SELECT b.race_id, r.race_year, r.name AS race_name, b.driver_id, d.name AS driver_name, b.lap, b.milliseconds, b.time
FROM b LEFT JOIN r ON b.race_id = r.race_id LEFT JOIN d ON b.driver_id = d.driver_id
WHERE b.milliseconds = b.best
"""

DRIVER_RACE_PACE_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL})
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM l GROUP BY race_id, driver_id
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH p AS ({PROCESSED_PIT_STOPS_SQL})
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM p GROUP BY race_id, driver_id
"""

QUALIFYING_TO_FINISH_SQL = f"""
WITH q AS ({PROCESSED_QUALIFYING_SQL}), r AS ({PROCESSED_RESULTS_SQL})
SELECT q.qualify_id, r.result_id, q.race_id, q.driver_id, q.position AS quali_position,
       r.position AS finish_position, q.position - r.position AS places_gained
FROM q JOIN r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}), d AS ({LATEST_DRIVERS_SQL}),
a AS (SELECT r.driver_id, count(DISTINCT r.race_id) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
             count(*) FILTER (WHERE position <= 3) AS podiums, sum(CAST(points AS DOUBLE)) AS total_points,
             min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
      FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY r.driver_id)
SELECT a.driver_id, d.name AS driver_name, starts, wins, podiums, total_points, first_season, last_season
FROM a LEFT JOIN d ON a.driver_id = d.driver_id
"""

CIRCUIT_WINNERS_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}), d AS ({LATEST_DRIVERS_SQL}),
c AS ({LATEST_CIRCUITS_SQL}),
w AS (SELECT ra.circuit_id, r.driver_id, count(*) AS wins
      FROM r JOIN ra ON r.race_id = ra.race_id
      WHERE r.position = 1 AND r.driver_id IN (SELECT driver_id FROM d)
      GROUP BY ra.circuit_id, r.driver_id),
t AS (SELECT *, max(wins) OVER (PARTITION BY circuit_id) AS m FROM w)
SELECT t.circuit_id, c.name AS circuit_name, t.driver_id, d.name AS driver_name, t.wins
FROM t LEFT JOIN c ON t.circuit_id = c.circuit_id LEFT JOIN d ON t.driver_id = d.driver_id
WHERE t.wins = t.m
"""

STANDINGS_AFTER_EACH_ROUND_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}),
s AS (SELECT ra.race_year, ra.round, r.race_id, r.driver_id, sum(CAST(r.points AS DOUBLE)) AS race_points
      FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ALL),
e AS (SELECT race_year, driver_id, min(round) AS first_round FROM s GROUP BY ALL),
g AS (SELECT e.race_year, ra.round, ra.race_id, e.driver_id
      FROM e JOIN ra ON e.race_year = ra.race_year WHERE ra.round >= e.first_round),
p AS (SELECT g.*, coalesce(s.race_points, 0) AS race_points
      FROM g LEFT JOIN s ON g.race_id = s.race_id AND g.driver_id = s.driver_id),
t AS (SELECT *, sum(race_points) OVER (PARTITION BY race_year, driver_id ORDER BY round
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date FROM p)
SELECT race_id, driver_id, race_year, round, points_to_date,
       CAST(dense_rank() OVER (PARTITION BY race_id ORDER BY points_to_date DESC) AS INTEGER) AS position_to_date
FROM t
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}),
c AS (SELECT r.race_id, ra.race_year, r.constructor_id, r.driver_id, min(r.position_order) AS o
      FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ALL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM c a JOIN c b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}),
p AS (SELECT *, lag(lap) OVER w AS pl, lag(position) OVER w AS pp FROM l
      WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
d AS (SELECT *, CASE WHEN pl = lap - 1 AND pp IS NOT NULL AND position IS NOT NULL THEN pp - position END AS delta
      FROM p)
SELECT race_id, driver_id, CAST(coalesce(sum(greatest(delta, 0)), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(-delta, 0)), 0) AS BIGINT) AS places_lost,
       count(*) FILTER (WHERE position = 1) AS laps_led
FROM d GROUP BY race_id, driver_id
"""

GRID_CONVERSION_RATES_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL})
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position <= 3) AS podiums,
       count(*) FILTER (WHERE position = 1) / count(*) AS win_rate,
       count(*) FILTER (WHERE position <= 3) / count(*) AS podium_rate
FROM r GROUP BY grid
"""

TEAM_RELIABILITY_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL})
SELECT ra.race_year, r.constructor_id, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS not_classified,
       count(*) FILTER (WHERE position_text = 'R') AS retirements,
       count(*) FILTER (WHERE position_text = 'R') / count(*) AS retirement_rate
FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ra.race_year, r.constructor_id
"""

RACE_WINNERS_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}), d AS ({LATEST_DRIVERS_SQL}),
co AS ({LATEST_CONSTRUCTORS_SQL})
SELECT r.result_id, r.race_id, ra.race_year, ra.name AS race_name, r.driver_id, d.name AS driver_name,
       co.name AS team, r.grid, r.time AS race_time, r.milliseconds
FROM r LEFT JOIN ra ON r.race_id = ra.race_id LEFT JOIN d ON r.driver_id = d.driver_id
LEFT JOIN co ON r.constructor_id = co.constructor_id
WHERE r.position = 1
"""

PIT_STOP_TIME_LOSS_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}), p AS ({PROCESSED_PIT_STOPS_SQL}),
m AS (SELECT race_id, driver_id, CAST(quantile_disc(milliseconds, 0.5) AS INTEGER) AS median_ms FROM l GROUP BY ALL)
SELECT p.race_id, p.driver_id, p.stop, p.lap, l.milliseconds AS pit_lap_ms, m.median_ms,
       CAST(l.milliseconds - m.median_ms AS INTEGER) AS loss_ms, p.milliseconds AS stop_ms
FROM p LEFT JOIN l ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap
LEFT JOIN m ON p.race_id = m.race_id AND p.driver_id = m.driver_id
"""


# ------------------------------------------------------------------ further race analytics

LAP_TEXT_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def lap_text_ms(text_col: str) -> Column:
    """``m:ss.SSS`` lap-time text as milliseconds; NULL for empty or other text."""
    c = F.col(text_col)
    ok = c.rlike(LAP_TEXT_PATTERN)
    minutes = F.regexp_extract(c, LAP_TEXT_PATTERN, 1).cast("int")
    seconds = F.regexp_extract(c, LAP_TEXT_PATTERN, 2).cast("int")
    millis = F.regexp_extract(c, LAP_TEXT_PATTERN, 3).cast("int")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def constructor_standings_after_each_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running team points after each race of a season, with the team's place (ties leave gaps)."""
    st = State(spark, source_dir)
    races = st.races().select("race_id", "race_year", "round")
    scored = (st.results().select("race_id", "constructor_id", "points")
              .join(races, "race_id", "inner")
              .groupBy("race_year", "round", "race_id", "constructor_id")
              .agg(F.sum(F.col("points").cast("double")).alias("race_points")))
    entrants = scored.groupBy("race_year", "constructor_id").agg(F.min("round").alias("first_round"))
    grid = (entrants.join(races, "race_year", "inner").filter(F.col("round") >= F.col("first_round"))
            .select("race_year", "round", "race_id", "constructor_id"))
    per_race = grid.join(scored.select("race_id", "constructor_id", "race_points"),
                         ["race_id", "constructor_id"], "left")
    running = Window.partitionBy("race_year", "constructor_id").orderBy("round") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = per_race.withColumn("points_to_date", F.sum(F.coalesce("race_points", F.lit(0.0))).over(running))
    place = Window.partitionBy("race_id").orderBy(F.desc("points_to_date"))
    return to_date.select("race_id", "constructor_id", "race_year", "round", "points_to_date",
                          F.rank().over(place).cast("int").alias("position_to_date"))


def stops_by_race(st: State) -> DataFrame:
    """Per race with pit stops, the different laps on which each driver stopped, as ``stops``."""
    return st.pit_stops().groupBy("race_id").agg(F.collect_set(F.struct("driver_id", "lap")).alias("stops"))


def lap_time_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per driver and race: clean laps (no pit-in or pit-out lap), their mean and spread.

    The few stops of a race meet its laps as one list, so laps are shuffled once, by race.
    """
    st = State(spark, source_dir)
    laps = st.lap_times().select("race_id", "driver_id", "lap", "milliseconds").join(stops_by_race(st), "race_id", "left")
    in_pit = F.array_contains("stops", F.struct("driver_id", "lap")) | F.array_contains("stops", F.struct("driver_id", (F.col("lap") - 1).alias("lap")))
    named = F.col("driver_id").isNotNull() & F.col("lap").isNotNull()
    clean = laps.filter(~F.coalesce(named & in_pit, F.lit(False)))
    return clean.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("clean_laps"), F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"))


def qualifying_gap_to_pole(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per qualifying entry: best session time in milliseconds and its gap to the race's pole time."""
    q = State(spark, source_dir).qualifying()
    best = q.select("qualify_id", "race_id", "driver_id", "position",
                    F.least(lap_text_ms("q1"), lap_text_ms("q2"), lap_text_ms("q3")).alias("best_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return best.withColumn("gap_ms", F.col("best_ms") - pole)


CONSTRUCTOR_STANDINGS_AFTER_EACH_ROUND_SQL = f"""
WITH r AS ({PROCESSED_RESULTS_SQL}), ra AS ({LATEST_RACES_SQL}),
s AS (SELECT ra.race_year, ra.round, r.race_id, r.constructor_id, sum(CAST(r.points AS DOUBLE)) AS race_points
      FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ALL),
e AS (SELECT race_year, constructor_id, min(round) AS first_round FROM s GROUP BY ALL),
g AS (SELECT e.race_year, ra.round, ra.race_id, e.constructor_id
      FROM e JOIN ra ON e.race_year = ra.race_year WHERE ra.round >= e.first_round),
p AS (SELECT g.*, coalesce(s.race_points, 0) AS race_points
      FROM g LEFT JOIN s ON g.race_id = s.race_id AND g.constructor_id = s.constructor_id),
t AS (SELECT *, sum(race_points) OVER (PARTITION BY race_year, constructor_id ORDER BY round
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date FROM p)
SELECT race_id, constructor_id, race_year, round, points_to_date,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY points_to_date DESC) AS INTEGER) AS position_to_date
FROM t
"""

LAP_TIME_CONSISTENCY_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}), p AS ({PROCESSED_PIT_STOPS_SQL}),
pl AS (SELECT race_id, driver_id, lap FROM p UNION ALL SELECT race_id, driver_id, lap + 1 FROM p)
SELECT race_id, driver_id, count(*) AS clean_laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM l WHERE NOT EXISTS (SELECT 1 FROM pl WHERE pl.race_id = l.race_id AND pl.driver_id = l.driver_id
                         AND pl.lap = l.lap)
GROUP BY race_id, driver_id
"""

_LAP_MS = ("CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}') THEN "
           "CAST(split_part({c}, ':', 1) AS INTEGER) * 60000 "
           "+ CAST(split_part(split_part({c}, ':', 2), '.', 1) AS INTEGER) * 1000 "
           "+ CAST(split_part({c}, '.', 2) AS INTEGER) END")

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH q AS ({PROCESSED_QUALIFYING_SQL}),
b AS (SELECT qualify_id, race_id, driver_id, position,
             least({_LAP_MS.format(c="q1")}, {_LAP_MS.format(c="q2")}, {_LAP_MS.format(c="q3")}) AS best_ms FROM q)
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms FROM b
"""


def teammate_qualifying_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and pair of team-mates: races both qualified and who out-qualified whom.

    A driver with several entries for one race counts with the best position;
    races where either has no qualifying position are left out.  Pairs come
    from a join of a team's cars within one race, a group bounded by the grid.
    """
    st = State(spark, source_dir)
    cars = (st.qualifying().filter(F.col("position").isNotNull())
            .groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position").alias("place"))
            .join(st.races().select("race_id", "race_year"), "race_id", "inner"))
    a = cars.select("race_id", "race_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                    F.col("place").alias("place_a"))
    b = cars.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                    F.col("place").alias("place_b"))
    pairs = a.join(b, ["race_id", "constructor_id"], "inner").filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("place_a") < F.col("place_b")).alias("a_ahead"),
        F.count_if(F.col("place_b") < F.col("place_a")).alias("b_ahead"))


TEAMMATE_QUALIFYING_HEAD_TO_HEAD_SQL = f"""
WITH q AS ({PROCESSED_QUALIFYING_SQL}), ra AS ({LATEST_RACES_SQL}),
c AS (SELECT q.race_id, ra.race_year, q.constructor_id, q.driver_id, min(q.position) AS place
      FROM q JOIN ra ON q.race_id = ra.race_id WHERE q.position IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM c a JOIN c b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id
"""


def race_lap_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each car's elapsed time after every lap, its place, and the gaps to the leader and the car ahead.

    Cars are compared at the same lap number.  A car with a lap missing has no
    elapsed time from there on, and so neither place nor gaps.
    """
    laps = State(spark, source_dir).lap_times().select("race_id", "driver_id", "lap", "milliseconds")
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    elapsed = laps.select(
        "race_id", "driver_id", "lap",
        F.when((F.col("lap") >= 1) & (F.count(counted).over(so_far) == F.col("lap")),
               F.sum(counted).over(so_far)).cast("bigint").alias("elapsed_ms"))
    cars = Window.partitionBy("race_id", "lap")
    order = cars.orderBy(F.asc_nulls_last("elapsed_ms"))
    ahead = F.max("elapsed_ms").over(order.rangeBetween(Window.unboundedPreceding, -1))
    return elapsed.select(
        "*", F.when(F.col("elapsed_ms").isNotNull(), F.rank().over(order)).cast("int").alias("place"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(cars)).alias("gap_to_leader_ms"),
        (F.col("elapsed_ms") - ahead).alias("gap_ahead_ms"))


RACE_LAP_CHART_SQL = f"""
WITH l AS ({PROCESSED_LAP_TIMES_SQL}),
e AS (SELECT a.race_id, a.driver_id, a.lap,
             CASE WHEN a.lap >= 1 AND count(b.lap) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
      FROM l a LEFT JOIN l b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap BETWEEN 1 AND a.lap
      GROUP BY a.race_id, a.driver_id, a.lap)
SELECT e.race_id, e.driver_id, e.lap, e.elapsed_ms,
       CAST(CASE WHEN e.elapsed_ms IS NOT NULL THEN 1 + count(o.lap) END AS INTEGER) AS place,
       e.elapsed_ms - coalesce(min(o.elapsed_ms), e.elapsed_ms) AS gap_to_leader_ms,
       e.elapsed_ms - max(o.elapsed_ms) AS gap_ahead_ms
FROM e LEFT JOIN e o ON e.race_id = o.race_id AND e.lap = o.lap AND o.elapsed_ms < e.elapsed_ms
GROUP BY e.race_id, e.driver_id, e.lap, e.elapsed_ms
"""
