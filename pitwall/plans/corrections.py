"""Row-level corrections applied to stored processed tables.

Updates and deletes rewrite only the partitions that hold matching rows;
partitions a delete leaves empty are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators import tables as TB
from pitwall.plans.layers import Layers
from pitwall.plans.state import fact_state
from pitwall.plans.state_sql import PROCESSED_RESULTS_SQL
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore

CORRECTION_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]


def rescore_top_ten_in(spark: SparkSession, table: str) -> None:
    """Top-ten finishes get ``11 - position`` points; other rows are left as they are."""
    TB.rewrite_changed_partitions(spark, table, TB.race_partition(spark, table), F.col("position") <= 10,
                                  update={"points": position_score("position").cast("float")})


def delete_outside_top_ten_in(spark: SparkSession, table: str) -> None:
    """Removes finishes classified below tenth; unclassified (NULL position) rows stay."""
    TB.rewrite_changed_partitions(spark, table, TB.race_partition(spark, table), F.col("position") > 10, delete=True)


def _stored_results(spark: SparkSession, source_dir: str) -> tuple[Layers, str]:
    layers = Layers.fresh(spark, "corrections")
    name = layers.processed("results")
    results = fact_state(FeedStore(spark, source_dir), FD.RESULTS, tasks=TB.write_tasks(spark))
    TB.overwrite_table(TB.with_race_range(results), name, FD.RESULTS.partition)
    return layers, name


def rescore_top_ten(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed results table after rescoring its top-ten finishes in place."""
    _, name = _stored_results(spark, source_dir)
    rescore_top_ten_in(spark, name)
    return spark.table(name).select(*CORRECTION_COLUMNS)


def delete_outside_top_ten(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed results table after deleting finishes below tenth place."""
    _, name = _stored_results(spark, source_dir)
    delete_outside_top_ten_in(spark, name)
    return spark.table(name).select(*CORRECTION_COLUMNS)


RESCORE_TOP_TEN_SQL = f"""
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points, file_date
FROM ({PROCESSED_RESULTS_SQL}) r
"""

DELETE_OUTSIDE_TOP_TEN_SQL = f"""
SELECT result_id, race_id, driver_id, position, points, file_date
FROM ({PROCESSED_RESULTS_SQL}) r WHERE position IS NULL OR position <= 10
"""
