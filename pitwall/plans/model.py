"""Chance of a top-ten finish, learned from past results and applied to upcoming races.

Features of a car in a race:

* ``grid``: the starting slot (a pit-lane start, slot 0, counts as the back);
* ``team_rate``: the team's share of top-ten finishes in the previous season;
* ``form``: the driver's share of top-ten finishes in earlier races of the
  season (the previous season's share before the first race).

A logistic regression (Spark ML, trained in parallel over partitions) maps
them to a probability.  Upcoming races are the scheduled races without any
result; each driver of that season is scored with their latest team, their
mean starting slot so far and their current form.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.state import State

BACK_OF_GRID = 30
FEATURES = ["grid_slot", "team_rate", "form"]


def _season_rates(cars: DataFrame, key: str, name: str) -> DataFrame:
    """Top-ten share per ``key`` and season, keyed to the following season."""
    return (cars.groupBy(key, "race_year").agg(F.avg("label").alias(name))
            .withColumn("race_year", F.col("race_year") + 1))


def training_rows(results: DataFrame, races: DataFrame) -> DataFrame:
    """One labelled row per car per race with the three features."""
    cars = (results.select("race_id", "driver_id", "constructor_id", "grid", "position")
            .join(races.select("race_id", "race_year", "round"), "race_id", "inner")
            .withColumn("label", F.when(F.col("position") <= 10, 1.0).otherwise(0.0))
            .withColumn("grid_slot", F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(BACK_OF_GRID))
                        .cast("double")))
    earlier = Window.partitionBy("driver_id", "race_year").orderBy("round").rowsBetween(
        Window.unboundedPreceding, -1)
    with_form = cars.withColumn("season_form", F.avg("label").over(earlier))
    out = (with_form.join(_season_rates(cars, "constructor_id", "team_rate"), ["constructor_id", "race_year"], "left")
           .join(_season_rates(cars, "driver_id", "last_season_form"), ["driver_id", "race_year"], "left"))
    return out.select("race_id", "race_year", "round", "driver_id", "constructor_id", "grid_slot", "label",
                      F.coalesce("team_rate", F.lit(0.0)).alias("team_rate"),
                      F.coalesce("season_form", "last_season_form", F.lit(0.0)).alias("form"))


def fit(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[assembler, lr]).fit(train)


def with_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("top_ten_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def held_out_auc(results: DataFrame, races: DataFrame, test_from_season: int) -> float:
    """Area under the ROC curve on seasons from ``test_from_season`` on, trained on earlier ones."""
    rows = training_rows(results, races)
    model = fit(rows.filter(F.col("race_year") < test_from_season))
    scored = model.transform(rows.filter(F.col("race_year") >= test_from_season))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def upcoming_entries(results: DataFrame, races: DataFrame, rows: DataFrame) -> DataFrame:
    """Every driver of a season paired with each of that season's races that has no result yet."""
    raced = results.select("race_id").distinct()
    upcoming = races.join(raced, "race_id", "left_anti").select("race_id", "race_year", "round")
    latest = Window.partitionBy("driver_id", "race_year").orderBy(F.desc("round"))
    current = (rows.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
               .select("driver_id", "race_year", "constructor_id", "team_rate"))
    season = rows.groupBy("driver_id", "race_year").agg(F.avg("grid_slot").alias("grid_slot"),
                                                        F.avg("label").alias("form"))
    entrants = current.join(season, ["driver_id", "race_year"])
    return upcoming.join(entrants, "race_year", "inner")


def top_ten_finish_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-ten probability of each driver in each upcoming race, from a model fit on all results."""
    st = State(spark, source_dir)
    results, races = st.results(), st.races()
    rows = training_rows(results, races)
    model = fit(rows)
    entries = upcoming_entries(results, races, rows)
    return with_probability(model, entries).select(
        "race_id", "race_year", "round", "driver_id", "constructor_id",
        F.col("grid_slot").alias("expected_grid"), "team_rate", "form", "top_ten_probability")
