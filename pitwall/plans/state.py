"""Tables as they stand after a delivery, computed in one pass over all deliveries.

Loading deliveries one by one with update-all upserts ends, for every key, in
the row of the last delivery that sent it.  These functions compute that end
state directly from the feeds with window functions (one shuffle on the key)
instead of one merge job per delivery, so reports can be recomputed from the
raw feeds at any scale without replaying history.  The incremental jobs in
``pitwall.plans.ingestion`` and ``pitwall.plans.presentation`` produce the same
rows through stored tables; the test suite checks the two against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import load_time, position_score, timestamp_from_parts, truncate_to_int
from pitwall.operators import merge as M
from pitwall.plans.shaping import DEFAULT_SOURCE, processed_columns, processed_rows
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore


def _latest(store: FeedStore, up_to: str | None) -> str:
    return up_to if up_to is not None else store.latest_delivery()


def dimension_state(store: FeedStore, feed: FD.Feed, up_to: str | None = None,
                    data_source: str = DEFAULT_SOURCE, clock: Column | None = None) -> DataFrame:
    """A dimension after delivery ``up_to`` (default latest): that delivery's rows."""
    d = _latest(store, up_to)
    rows = processed_rows(feed, store.delivery(feed, d), data_source, d, clock)
    return rows.select(*processed_columns(feed))


def dimension_history(store: FeedStore, feed: FD.Feed, up_to: str | None = None,
                      data_source: str = DEFAULT_SOURCE, clock: Column | None = None) -> DataFrame:
    """Every delivery's version of a dimension, tagged with ``file_date``."""
    if feed is FD.RACES:
        return races_with_history(store, up_to)
    raw = store.up_to(feed, up_to)
    return processed_rows(feed, raw, data_source, F.col("file_date"), clock)


def delivered_fact_rows(store: FeedStore, feed: FD.Feed, up_to: str | None = None, data_source: str = DEFAULT_SOURCE,
                        clock: Column | None = None, tasks: int | None = None) -> DataFrame:
    """What each delivery writes for a fact feed: its rows after the delivery's own
    rules (dedupe, conflict check), renamed, tagged with ``file_date``."""
    raw = store.up_to(feed, up_to)
    return processed_rows(feed, raw, data_source, F.col("file_date"), clock, tasks)


def fact_state(store: FeedStore, feed: FD.Feed, up_to: str | None = None, data_source: str = DEFAULT_SOURCE,
               clock: Column | None = None, tasks: int | None = None) -> DataFrame:
    """A fact table after loading every delivery up to ``up_to`` in date order."""
    rows = delivered_fact_rows(store, feed, up_to, data_source, clock, tasks)
    latest = M.last_per_key if feed.reject_conflicts else M.latest_per_key
    return latest(rows, feed.keys).select(*processed_columns(feed))


def races_with_history(store: FeedStore, up_to: str | None = None) -> DataFrame:
    """Races of every delivery, processed, with the delivery that sent them."""
    raw = store.up_to(FD.RACES, up_to)
    reduced = raw.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("circuitId").alias("circuit_id"), "name", "date", "time", "file_date")
    return reduced.withColumn("race_timestamp", timestamp_from_parts("date", "time"))


# ---------------------------------------------------------------- presentation

RACE_RESULTS_COLUMNS = ["race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
                        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                        "points", "position", "file_date", "created_date"]


def race_results_source(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                        constructors: DataFrame, per_delivery: bool, clock: Column | None = None) -> DataFrame:
    """Results joined to race, circuit, driver and team; rows missing a partner drop.

    With ``per_delivery`` every input carries ``file_date`` and each result
    meets the dimensions delivered with it.  The dimensions are small next to
    the facts, and Spark broadcasts them when its size estimate allows.
    """
    fd = ["file_date"] if per_delivery else []
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id", *fd)
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *fd)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), *fd)
    co = constructors.select("constructor_id", F.col("name").alias("team"), *fd)
    res = results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                         F.col("time").alias("race_time"), "points", "position", "file_date")
    race_circuit = ra.join(ci, ["circuit_id", *fd], "inner")
    joined = (res.join(race_circuit, ["race_id", *fd], "inner")
              .join(dr, ["driver_id", *fd], "inner")
              .join(co, ["constructor_id", *fd], "inner"))
    return joined.withColumn("created_date", load_time(clock))


def _unnamed_slot() -> Column:
    """NULL for named rows; a per-row value for rows without a driver name.

    Added to the (race, driver name) key, it keeps every unnamed row apart
    (such rows never match each other) while named rows group by name, so the
    rule needs no separate branch for NULL names.
    """
    return F.when(F.col("driver_name").isNull(), F.struct("result_id", "file_date"))


def reduce_race_results(source: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per (race, driver name) within a delivery, the lowest result id
    winning; rows without a driver name are never matched, so all stay."""
    keyed = source.withColumn("_pw_slot", _unnamed_slot())
    return M.dedupe_by_key(keyed, (*per, "race_id", "driver_name", "_pw_slot"), ("result_id",)).drop("_pw_slot")


def race_results_state(store: FeedStore, up_to: str | None = None, data_source: str = DEFAULT_SOURCE,
                       clock: Column | None = None) -> DataFrame:
    """The race_results table after every delivery up to ``up_to``, in date order.

    Each delivery's written results meet that delivery's dimensions; per
    (race, driver name) the last delivery wins; unnamed rows accumulate.
    """
    return race_results_from(
        delivered_fact_rows(store, FD.RESULTS, up_to, data_source, clock),
        races_with_history(store, up_to),
        dimension_history(store, FD.CIRCUITS, up_to, data_source, clock),
        dimension_history(store, FD.DRIVERS, up_to, data_source, clock),
        dimension_history(store, FD.CONSTRUCTORS, up_to, data_source, clock), clock)


def race_results_from(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, clock: Column | None = None) -> DataFrame:
    """race_results from the results each delivery wrote and every delivery's dimensions."""
    source = race_results_source(results, races, circuits, drivers, constructors, per_delivery=True, clock=clock)
    keyed = reduce_race_results(source, ("file_date",)).withColumn("_pw_slot", _unnamed_slot())
    latest = M.latest_per_key(keyed, ("race_id", "driver_name", "_pw_slot"))
    return latest.select(*RACE_RESULTS_COLUMNS)


def driver_standings_from(race_results: DataFrame, *more: Column) -> DataFrame:
    """Season standings of drivers: points, wins, any ``more`` aggregates and a dense rank per season."""
    agg = (race_results.groupBy("race_year", "driver_name", "driver_nationality")
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count_if(F.col("position") == 1).alias("wins"), *more))
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.dense_rank().over(w).cast("int"))


def constructor_standings_from(race_results: DataFrame, *more: Column) -> DataFrame:
    """Season standings of teams: wins, points, any ``more`` aggregates and a rank with gaps per season."""
    agg = (race_results.groupBy("race_year", "team")
           .agg(F.count_if(F.col("position") == 1).alias("wins"),
                F.sum(F.col("points").cast("double")).alias("total_points"), *more))
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                      "calculated_points", "created_date", "updated_date"]


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                    per_delivery: bool) -> DataFrame:
    """Top-ten finishes joined to driver, team and race, scored ``11 - position``."""
    fd = ["file_date"] if per_delivery else []
    res = (results.filter(F.col("position") <= 10)
           .select("race_id", "driver_id", "constructor_id", "position", "points", *fd))
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), *fd)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *fd)
    ra = races.select("race_id", "race_year", *fd)
    joined = (res.join(dr, ["driver_id", *fd], "inner")
              .join(co, ["constructor_id", *fd], "inner")
              .join(ra, ["race_id", *fd], "inner"))
    return joined.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                         truncate_to_int("points").alias("points"),
                         position_score("position").alias("calculated_points"), *fd)


def calculated_race_results_state(store: FeedStore, up_to: str | None = None,
                                  data_source: str = DEFAULT_SOURCE, clock: Column | None = None,
                                  origin: bool = False) -> DataFrame:
    """The scored top-ten table after every delivery up to ``up_to``.

    A pair first scored by delivery E keeps E's year, team and name; its
    position and scores come from the last delivery that scored it; it counts
    as updated when more than one delivery scored it.  Rows never leave.  With ``origin``, ``created_file_date`` names the
    delivery that first scored the pair.
    """
    scored = scored_finishes(
        delivered_fact_rows(store, FD.RESULTS, up_to, data_source, clock),
        races_with_history(store, up_to),
        dimension_history(store, FD.DRIVERS, up_to, data_source, clock),
        dimension_history(store, FD.CONSTRUCTORS, up_to, data_source, clock),
        per_delivery=True)
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    now = load_time(clock)
    agg = (scored.groupBy("driver_id", "race_id")
           .agg(F.min_by(first, "file_date").alias("f"), F.max_by(last, "file_date").alias("l"),
                F.count(F.lit(1)).alias("n"), F.min("file_date").alias("created_file_date")))
    return agg.select(
        F.col("f.race_year").alias("race_year"), F.col("f.team_name").alias("team_name"), "driver_id",
        F.col("f.driver_name").alias("driver_name"), "race_id", F.col("l.position").alias("position"),
        F.col("l.points").alias("points"), F.col("l.calculated_points").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("n") > 1, now).cast("timestamp").alias("updated_date"), *["created_file_date"] * origin)


class State:
    """Lazily built state-after-delivery views over one feed store, shared by reports."""

    def __init__(self, spark: SparkSession, source_dir: str, up_to: str | None = None,
                 data_source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.store = FeedStore(spark, source_dir)
        self.up_to = up_to
        self.data_source = data_source
        self._latest: str | None = None

    def latest(self) -> str:
        """The delivery the dimensions are taken from (looked up once)."""
        if self._latest is None:
            self._latest = self.up_to or self.store.latest_delivery()
        return self._latest

    def dimension(self, feed: FD.Feed) -> DataFrame:
        return dimension_state(self.store, feed, self.latest(), self.data_source)

    def fact(self, feed: FD.Feed) -> DataFrame:
        return fact_state(self.store, feed, self.up_to, self.data_source)

    def circuits(self) -> DataFrame:
        return self.dimension(FD.CIRCUITS)

    def races(self) -> DataFrame:
        return self.dimension(FD.RACES)

    def drivers(self) -> DataFrame:
        return self.dimension(FD.DRIVERS)

    def constructors(self) -> DataFrame:
        return self.dimension(FD.CONSTRUCTORS)

    def results(self) -> DataFrame:
        return self.fact(FD.RESULTS)

    def lap_times(self) -> DataFrame:
        return self.fact(FD.LAP_TIMES)

    def pit_stops(self) -> DataFrame:
        return self.fact(FD.PIT_STOPS)

    def qualifying(self) -> DataFrame:
        return self.fact(FD.QUALIFYING)

    def race_results(self) -> DataFrame:
        return race_results_state(self.store, self.up_to, self.data_source)

    def calculated_race_results(self) -> DataFrame:
        return calculated_race_results_state(self.store, self.up_to, self.data_source)
