"""Dominance reports and season summaries.

The dominance reports read the scored top-ten table (``calculated_race_results``):
every row is one top-ten finish scored ``11 - position``.  A driver or team
is dominant with enough such rows; reports give the count, total and mean of
the scores, rank by mean, and follow the best-ranked across the years.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
feeds, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import global_rank, top_k_with_ties
from pitwall.plans import state as S
from pitwall.plans.state_sql import CALCULATED_RACE_RESULTS_SQL, RACE_RESULTS_SQL

DRIVER_MIN_ROWS = 50
TEAM_MIN_ROWS = 100
# Eras of the reports, bounds inclusive; the earlier team era ends in 2011.
DRIVER_ERAS = ((2011, 2020), (2001, 2010))
TEAM_ERAS = ((2011, 2020), (2001, 2011))


# ------------------------------------------------------------------ operators

def dominance(scored: DataFrame, entity: str, min_rows: int, era: tuple[int, int] | None = None) -> DataFrame:
    """Count, total and mean score per entity with at least ``min_rows`` scored rows."""
    df = scored
    if era is not None:
        df = df.filter(F.col("race_year").between(era[0], era[1]))
    agg = (df.groupBy(entity)
           .agg(F.count(F.lit(1)).alias("total_races"),
                F.sum("calculated_points").cast("bigint").alias("total_points"),
                F.avg("calculated_points").alias("average_points")))
    return agg.filter(F.col("total_races") >= min_rows)


def dominance_by_era(scored: DataFrame, entity: str, min_rows: int,
                     eras: tuple[tuple[int, int], ...]) -> DataFrame:
    """:func:`dominance` within each era; each era applies its own minimum."""
    out = None
    for lo, hi in eras:
        part = dominance(scored, entity, min_rows, (lo, hi)).select(
            F.lit(lo).cast("int").alias("era_from"), F.lit(hi).cast("int").alias("era_to"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def ranked(scored: DataFrame, entity: str, min_rows: int, rank_name: str) -> DataFrame:
    """Dominant entities with a rank over all of them by mean score (gaps after ties)."""
    return global_rank(dominance(scored, entity, min_rows), "average_points", rank_name)


def yearly_trend(scored: DataFrame, entity: str, min_rows: int, k: int) -> DataFrame:
    """Year-by-year count, total and mean score of the entities ranked ``k`` or better."""
    best = top_k_with_ties(dominance(scored, entity, min_rows), "average_points", k).select(entity)
    yearly = (scored.join(best, entity, "left_semi")
              .groupBy("race_year", entity)
              .agg(F.count(F.lit(1)).alias("total_races"),
                   F.sum("calculated_points").cast("bigint").alias("total_points"),
                   F.avg("calculated_points").alias("average_points")))
    return yearly.orderBy(F.col("race_year").asc(), F.col("average_points").desc())


# ------------------------------------------------------------------ queries

def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.State(spark, source_dir).calculated_race_results()


def dominant_drivers(spark: SparkSession, source_dir: str, min_rows: int = DRIVER_MIN_ROWS) -> DataFrame:
    """Drivers with at least ``min_rows`` scored top-ten finishes, best mean first."""
    return dominance(_scored(spark, source_dir), "driver_name", min_rows).orderBy(F.desc("average_points"))


def dominant_teams(spark: SparkSession, source_dir: str, min_rows: int = TEAM_MIN_ROWS) -> DataFrame:
    """Teams with at least ``min_rows`` scored top-ten finishes (every car counts)."""
    return dominance(_scored(spark, source_dir), "team_name", min_rows).orderBy(F.desc("average_points"))


def dominant_drivers_by_era(spark: SparkSession, source_dir: str, min_rows: int = DRIVER_MIN_ROWS,
                            eras: tuple[tuple[int, int], ...] = DRIVER_ERAS) -> DataFrame:
    """Dominant drivers within each era, each era with its own minimum."""
    return dominance_by_era(_scored(spark, source_dir), "driver_name", min_rows, eras).orderBy(
        F.desc("era_from"), F.desc("average_points"))


def dominant_teams_by_era(spark: SparkSession, source_dir: str, min_rows: int = TEAM_MIN_ROWS,
                          eras: tuple[tuple[int, int], ...] = TEAM_ERAS) -> DataFrame:
    """Dominant teams within each era, each era with its own minimum."""
    return dominance_by_era(_scored(spark, source_dir), "team_name", min_rows, eras).orderBy(
        F.desc("era_from"), F.desc("average_points"))


def ranked_drivers(spark: SparkSession, source_dir: str, min_rows: int = DRIVER_MIN_ROWS,
                   view_name: str = "v_dominant_drivers") -> DataFrame:
    """Dominant drivers with ``driver_rank``, registered as a named view for reports."""
    df = ranked(_scored(spark, source_dir), "driver_name", min_rows, "driver_rank")
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name).orderBy("driver_rank")


def ranked_teams(spark: SparkSession, source_dir: str, min_rows: int = TEAM_MIN_ROWS,
                 view_name: str = "v_dominant_teams") -> DataFrame:
    """Dominant teams with ``team_rank``, registered as a named view for reports."""
    df = ranked(_scored(spark, source_dir), "team_name", min_rows, "team_rank")
    df.createOrReplaceTempView(view_name)
    return spark.table(view_name).orderBy("team_rank")


def top_drivers_by_year(spark: SparkSession, source_dir: str, k: int = 10,
                        min_rows: int = DRIVER_MIN_ROWS) -> DataFrame:
    """Yearly scores of the drivers ranked ``k`` or better of all time."""
    return yearly_trend(_scored(spark, source_dir), "driver_name", min_rows, k)


def top_teams_by_year(spark: SparkSession, source_dir: str, k: int = 5,
                      min_rows: int = TEAM_MIN_ROWS) -> DataFrame:
    """Yearly scores of the teams ranked ``k`` or better of all time."""
    return yearly_trend(_scored(spark, source_dir), "team_name", min_rows, k)


def _race_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.State(spark, source_dir).race_results()


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Driver standings of every season present in ``race_results``."""
    return S.driver_standings_from(race_results)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Team standings of every season present in ``race_results``."""
    return S.constructor_standings_from(race_results)


def season_champions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank-one driver(s) and team(s) of every season, ties giving several rows."""
    rr = _race_results(spark, source_dir)
    drivers = (S.driver_standings_from(rr).filter(F.col("rank") == 1)
               .select("race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
                       "total_points", "wins"))
    teams = (S.constructor_standings_from(rr).filter(F.col("rank") == 1)
             .select("race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
                     "total_points", "wins"))
    return drivers.unionByName(teams)


def season_top_drivers(spark: SparkSession, source_dir: str, season: int | str = 2020,
                       view_name: str = "race_results_current") -> DataFrame:
    """Points and distinct races per driver of one season, the season bound as a value.

    The season is passed to Spark SQL as a named parameter, never pasted into
    the text; a value that is not an integer is rejected before any SQL runs.
    """
    if isinstance(season, bool) or not isinstance(season, (int, str)):
        raise TypeError("season must be an integer")
    if isinstance(season, str):
        if not season.strip().lstrip("-").isdigit():
            raise ValueError(f"season must be an integer, got {season!r}")
        season = int(season.strip())
    _race_results(spark, source_dir).createOrReplaceTempView(view_name)
    return spark.sql(
        f"SELECT driver_name, sum(CAST(points AS DOUBLE)) AS total_points, "
        f"count(DISTINCT race_name) AS races FROM {view_name} WHERE race_year = :season GROUP BY driver_name",
        args={"season": int(season)})


def results_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct race names and total points of the race results table."""
    return _race_results(spark, source_dir).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("race_name").alias("distinct_races"),
        F.sum(F.col("points").cast("double")).alias("total_points"))


def driver_season_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points, distinct races and in-season rank (with gaps) per driver and season."""
    from pitwall.operators.ranking import rank_in_partition
    agg = (_race_results(spark, source_dir).groupBy("race_year", "driver_name")
           .agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                F.count_distinct("race_name").alias("distinct_races")))
    return rank_in_partition(agg, ["race_year"], [F.desc("total_points")], "season_rank")


def team_points_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's share of the points scored in its season."""
    agg = (_race_results(spark, source_dir).groupBy("race_year", "team")
           .agg(F.sum(F.col("points").cast("double")).alias("team_points")))
    season = F.sum("team_points").over(Window.partitionBy("race_year"))
    out = agg.withColumn("season_points", season)
    return out.withColumn("share", F.when(F.col("season_points") != 0,
                                          F.col("team_points") / F.col("season_points")))


def points_system_rescore(spark: SparkSession, source_dir: str,
                          scale: tuple[int, ...] = tuple(range(10, 0, -1))) -> DataFrame:
    """Season standings under one points scale for all eras, beside the official ones.

    ``scale`` holds the points of places 1, 2 and so on; other places score 0.
    """
    rr = _race_results(spark, source_dir)
    score = F.coalesce(F.get(F.array(*map(F.lit, scale)), F.col("position") - 1), F.lit(0))
    points = F.sum(score).cast("bigint").alias("rescored_points")
    place = Window.partitionBy("race_year").orderBy(F.desc("rescored_points"), F.desc("wins"))

    def beside(standings: DataFrame, kind: str, name: str, nationality, rank) -> DataFrame:
        return standings.select(
            "race_year", F.lit(kind).alias("kind"), F.col(name).alias("name"), nationality.alias("driver_nationality"),
            F.col("total_points").alias("official_points"), F.col("rank").alias("official_rank"), "wins",
            "rescored_points", rank.over(place).cast("int").alias("rescored_rank"))

    return beside(S.driver_standings_from(rr, points), "driver", "driver_name", F.col("driver_nationality"),
                  F.dense_rank()).unionByName(
        beside(S.constructor_standings_from(rr, points), "team", "team", F.lit(None).cast("string"), F.rank()))


def driver_standings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings after the last delivery, computed from the feeds."""
    return S.driver_standings_from(_race_results(spark, source_dir))


def constructor_standings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team standings after the last delivery, computed from the feeds."""
    return S.constructor_standings_from(_race_results(spark, source_dir))


# ------------------------------------------------------------------ reference SQL

def _dominance_sql(entity: str, min_rows: int, where: str = "") -> str:
    return (f"SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points, "
            f"avg(calculated_points) AS average_points FROM c {where} GROUP BY {entity} "
            f"HAVING count(*) >= {min_rows}")


DOMINANT_DRIVERS_SQL = (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}) "
                        + _dominance_sql("driver_name", DRIVER_MIN_ROWS) + " ORDER BY average_points DESC")
DOMINANT_TEAMS_SQL = (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}) "
                      + _dominance_sql("team_name", TEAM_MIN_ROWS) + " ORDER BY average_points DESC")


def _era_sql(entity: str, min_rows: int, eras) -> str:
    parts = [f"SELECT CAST({lo} AS INTEGER) AS era_from, CAST({hi} AS INTEGER) AS era_to, * FROM ("
             + _dominance_sql(entity, min_rows, f"WHERE race_year BETWEEN {lo} AND {hi}") + ")"
             for lo, hi in eras]
    return (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}) " + " UNION ALL ".join(parts)
            + " ORDER BY era_from DESC, average_points DESC")


DOMINANT_DRIVERS_BY_ERA_SQL = _era_sql("driver_name", DRIVER_MIN_ROWS, DRIVER_ERAS)
DOMINANT_TEAMS_BY_ERA_SQL = _era_sql("team_name", TEAM_MIN_ROWS, TEAM_ERAS)

RANKED_DRIVERS_SQL = (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}), d AS ("
                      + _dominance_sql("driver_name", DRIVER_MIN_ROWS)
                      + ") SELECT *, CAST(rank() OVER (ORDER BY average_points DESC) AS INTEGER) AS driver_rank "
                        "FROM d ORDER BY driver_rank")
RANKED_TEAMS_SQL = (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}), d AS ("
                    + _dominance_sql("team_name", TEAM_MIN_ROWS)
                    + ") SELECT *, CAST(rank() OVER (ORDER BY average_points DESC) AS INTEGER) AS team_rank "
                      "FROM d ORDER BY team_rank")


def _trend_sql(entity: str, min_rows: int, k: int) -> str:
    return (f"WITH c AS ({CALCULATED_RACE_RESULTS_SQL}), d AS (" + _dominance_sql(entity, min_rows)
            + f"), r AS (SELECT {entity}, rank() OVER (ORDER BY average_points DESC) AS rk FROM d) "
            f"SELECT race_year, {entity}, count(*) AS total_races, "
            f"CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS average_points "
            f"FROM c WHERE {entity} IN (SELECT {entity} FROM r WHERE rk <= {k}) "
            f"GROUP BY race_year, {entity} ORDER BY race_year, average_points DESC")


TOP_DRIVERS_BY_YEAR_SQL = _trend_sql("driver_name", DRIVER_MIN_ROWS, 10)
TOP_TEAMS_BY_YEAR_SQL = _trend_sql("team_name", TEAM_MIN_ROWS, 5)

DRIVER_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
s AS (SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM rr GROUP BY race_year, driver_name, driver_nationality)
SELECT *, CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM s
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
s AS (SELECT race_year, team, count(*) FILTER (WHERE position = 1) AS wins,
             sum(CAST(points AS DOUBLE)) AS total_points
      FROM rr GROUP BY race_year, team)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM s
"""

POINTS_SYSTEM_RESCORE_SQL = f"""
WITH rr AS (SELECT *, CASE WHEN position BETWEEN 1 AND 10 THEN 11 - position ELSE 0 END AS score FROM ({RACE_RESULTS_SQL})),
ds AS (SELECT s.*, (SELECT sum(score) FROM rr WHERE rr.race_year = s.race_year AND rr.driver_name IS NOT DISTINCT FROM s.driver_name
                    AND rr.driver_nationality IS NOT DISTINCT FROM s.driver_nationality) AS new FROM ({DRIVER_STANDINGS_SQL}) s),
cs AS (SELECT s.*, (SELECT sum(score) FROM rr WHERE rr.race_year = s.race_year AND rr.team IS NOT DISTINCT FROM s.team) AS new
       FROM ({CONSTRUCTOR_STANDINGS_SQL}) s)
SELECT race_year, 'driver' AS kind, driver_name AS name, driver_nationality, total_points AS official_points,
       rank AS official_rank, wins, CAST(new AS BIGINT) AS rescored_points,
       CAST(dense_rank() OVER (PARTITION BY race_year ORDER BY new DESC, wins DESC) AS INTEGER) AS rescored_rank FROM ds
UNION ALL
SELECT race_year, 'team', team, NULL, total_points, rank, wins, CAST(new AS BIGINT),
       CAST(rank() OVER (PARTITION BY race_year ORDER BY new DESC, wins DESC) AS INTEGER) FROM cs
"""

SEASON_CHAMPIONS_SQL = f"""
WITH ds AS ({DRIVER_STANDINGS_SQL}), cs AS ({CONSTRUCTOR_STANDINGS_SQL})
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM ds WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, total_points, wins FROM cs WHERE rank = 1
"""

SEASON_TOP_DRIVERS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT driver_name, sum(CAST(points AS DOUBLE)) AS total_points, count(DISTINCT race_name) AS races
FROM rr WHERE race_year = 2020 GROUP BY driver_name
"""

RESULTS_TOTALS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT count(*) AS row_count, count(DISTINCT race_name) AS distinct_races,
       sum(CAST(points AS DOUBLE)) AS total_points FROM rr
"""

DRIVER_SEASON_POINTS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
s AS (SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
             count(DISTINCT race_name) AS distinct_races FROM rr GROUP BY race_year, driver_name)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS season_rank FROM s
"""

TEAM_POINTS_SHARE_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
s AS (SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS team_points FROM rr GROUP BY race_year, team)
SELECT race_year, team, team_points, sum(team_points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(team_points) OVER (PARTITION BY race_year) <> 0
            THEN team_points / sum(team_points) OVER (PARTITION BY race_year) END AS share
FROM s
"""
