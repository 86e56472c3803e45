"""History of drivers' details, with the period in which each state was valid.

A fact can then be read with the details of its time: join on the driver and on
``valid_from <= file_date and (valid_to is null or file_date < valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables as TB
from pitwall.plans import ingestion as IN
from pitwall.plans.layers import Layers
from pitwall.plans.state_sql import DRIVER_FULL_NAME_SQL
from pitwall.session import new_run_dir
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore

DRIVER_HISTORY = "driver_history"
STATE = ["driver_ref", "number", "code", "name", "dob", "nationality"]
HISTORY_DDL = ("driver_id bigint, version int, driver_ref string, number int, code string, name string, dob date, nationality string, "
               "valid_from string, valid_to string")


def extended(history: DataFrame, drivers: DataFrame, file_date: str) -> DataFrame:
    """``history`` after one more delivery with these ``drivers``.

    A driver whose state is as before stays; another state, or a driver's absence, ends the open row on ``file_date``; a
    state that was not open gets a new row with the driver's next version.
    """
    state = F.struct(*STATE)
    known = history.groupBy("driver_id").agg(
        F.max("version").alias("last"), F.max(F.when(F.col("valid_to").isNull(), state)).alias("open"))
    delivered = drivers.select("driver_id", state.alias("now"))
    both = known.join(delivered, "driver_id", "full").select("driver_id", "last", "now", F.col("open").eqNullSafe(F.col("now")).alias("same"))
    changed = both.filter("not same")
    kept = history.join(changed.select("driver_id", F.lit(True).alias("ends")), "driver_id", "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() & F.col("ends"), file_date).otherwise(F.col("valid_to")))
    new = changed.filter("now is not null").select(
        "driver_id", (F.coalesce("last", F.lit(0)) + 1).alias("version"), "now.*", F.lit(file_date).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"))
    return kept.select(new.columns).unionByName(new)


def extend_driver_history_into(layers: Layers, store, file_date: str) -> DataFrame:
    """Brings the stored history up to a delivery, which must not be older than the last one; repeating the last changes nothing."""
    spark, name = layers.spark, layers.processed(DRIVER_HISTORY)
    history = spark.table(name) if TB.table_exists(spark, name) else spark.createDataFrame([], HISTORY_DDL)
    path = new_run_dir(spark, "driver-history")  # a table cannot be replaced while it is read
    extended(history, IN.delivery_rows(store, FD.DRIVERS, file_date), file_date).write.parquet(path)
    TB.overwrite_table(spark.read.schema(HISTORY_DDL).parquet(path), name)
    return spark.table(name)


def driver_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after every delivery, extended by one at a time."""
    store, layers = FeedStore(spark, source_dir), Layers.fresh(spark, "driver-history")
    for file_date in store.delivery_dates():
        history = extend_driver_history_into(layers, store, file_date)
    return history


# The same table from all deliveries at once: a row begins where the delivery before lacks the driver or has another state.
DRIVER_HISTORY_SQL = f"""
WITH dates AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS k FROM (SELECT DISTINCT file_date FROM circuits) d),
states AS (SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, {DRIVER_FULL_NAME_SQL} AS name, dob, nationality, k
           FROM drivers JOIN dates USING (file_date)),
marked AS (SELECT s.*, NOT EXISTS (
             SELECT 1 FROM states b WHERE b.driver_id = s.driver_id AND b.k = s.k - 1
             AND {' AND '.join(f'b.{c} IS NOT DISTINCT FROM s.{c}' for c in STATE)}) AS begins FROM states s),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY driver_id ORDER BY k) AS version FROM marked)
SELECT driver_id, CAST(version AS INTEGER) AS version, {', '.join(f'any_value({c}) AS {c}' for c in STATE)},
       (SELECT file_date FROM dates WHERE dates.k = min(runs.k)) AS valid_from, (SELECT file_date FROM dates WHERE dates.k = max(runs.k) + 1) AS valid_to
FROM runs GROUP BY driver_id, version
"""
