"""Working on the tables that earlier processes left in storage.

Spark's catalog may be new in every process while the files stay.
:func:`register_stored_tables` names the stored tables of both layers again,
so the next delivery can be loaded into them and reports can read them.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables as TB
from pitwall.plans import checked as C
from pitwall.plans import ingestion as IN
from pitwall.plans import presentation as P
from pitwall.plans import reports as R
from pitwall.plans.driver_history import DRIVER_HISTORY
from pitwall.plans.layers import Layers
from pitwall.plans.revisions import REVISIONS
from pitwall.plans.shaping import DEFAULT_SOURCE
from pitwall.session import run_suffix, run_together
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore

PRESENTATION_TABLES = (P.RACE_RESULTS, P.DRIVER_RANKINGS, P.CONSTRUCTION_STANDINGS, P.CALCULATED)
PUBLISHED = "published_reports"
# Folder names do not tell a partition column's type.
PARTITION_TYPES = {TB.RACE_RANGE: "bigint", "race_id": "bigint", "race_year": "int", "file_date": "string"}


def register_stored_tables(layers: Layers) -> None:
    """Registers every stored table of the three layers that the catalog does not know.

    No stored file changes, and registering again does nothing.  A folder without a finished file, left by a
    write that was stopped, holds no table.
    """
    known = [("processed", f.table, f.partition) for f in FD.ALL_FEEDS] + [("processed", P.LOAD_LOG, None)]
    known += [("presentation", t, "race_year") for t in PRESENTATION_TABLES] + [("presentation", PUBLISHED, None)]
    known += [("raw", t, "file_date") for t in (C.QUALITY, C.QUARANTINE, C.LOADS)]
    known += [("processed", DRIVER_HISTORY, None), ("presentation", REVISIONS, None)]
    for layer, table, partition in known:
        name = getattr(layers, layer)(table)
        if TB.table_exists(layers.spark, name):
            continue
        location = f"{layers.location(layer)}/{table}"
        try:
            if partition == TB.RACE_RANGE and partition not in layers.spark.read.parquet(location).columns:
                partition = "race_id"  # stored with a folder for each race
            TB.register_location(layers.spark, name, location,
                                 {partition: PARTITION_TYPES[partition]} if partition else None)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise


def _table_rows(layers: Layers) -> dict[tuple[str, str], int]:
    """Rows of the twelve tables; 0 for one that does not exist."""
    names = {("processed", f.table): layers.processed(f.table) for f in FD.ALL_FEEDS}
    names |= {("presentation", t): layers.presentation(t) for t in PRESENTATION_TABLES}
    rows = lambda name: layers.spark.table(name).count() if TB.table_exists(layers.spark, name) else 0
    return dict(zip(names, run_together(layers.spark, *[partial(rows, name) for name in names.values()])))


def continue_stored_load(spark: SparkSession, source_dir: str, file_date: str | None = None,
                         data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loads one delivery (default the latest) into tables that the catalog did not know before.

    The earlier deliveries are stored first.  Databases without any table are
    then put over the same folders, as in a new process, the stored tables are
    registered there, and the delivery is loaded into them.  Returns each
    table's rows after registering and after the load.
    """
    store = FeedStore(spark, source_dir)
    dates = store.delivery_dates()
    target = file_date or dates[-1]
    if target not in dates:
        raise ValueError(f"no delivery of {target}")
    first = Layers.fresh(spark, "stored-load")
    earlier = [d for d in dates if d < target]
    if earlier:
        run_together(spark, partial(IN.bootstrap_processed, first, store, earlier[-1], data_source),
                     partial(P.bootstrap_presentation, first, store, earlier[-1], data_source))
    suffix = run_suffix()
    layers = Layers(spark, first.root, f"f1_raw_{suffix}", f"f1_processed_{suffix}", f"f1_presentation_{suffix}")
    layers.create()
    register_stored_tables(layers)
    found = _table_rows(layers)
    IN.ingest_delivery_into(layers, store, target, data_source)
    P.refresh_presentation_into(layers, P.ProcessedInputs(layers), target)
    after = _table_rows(layers)
    return spark.createDataFrame([(*key, found[key], after[key]) for key in after],
                                 "layer string, table_name string, rows_found bigint, rows_after bigint")


def publish_reports_into(layers: Layers) -> DataFrame:
    """Writes all dominance reports over the stored scored finishes as one table, replacing the last publication."""
    scored = P.calculated_table(layers)
    nothing = F.lit(None).cast("int")
    out = None
    for plural, entity, least, eras, k in (("drivers", "driver_name", R.DRIVER_MIN_ROWS, R.DRIVER_ERAS, 10),
                                           ("teams", "team_name", R.TEAM_MIN_ROWS, R.TEAM_ERAS, 5)):
        year = F.col("race_year")
        for report, rows, low, high, rank in (
                (f"ranked_{plural}", R.ranked(scored, entity, least, "rank"), nothing, nothing, F.col("rank")),
                (f"dominant_{plural}_by_era", R.dominance_by_era(scored, entity, least, eras),
                 F.col("era_from"), F.col("era_to"), nothing),
                (f"top_{plural}_by_year", R.yearly_trend(scored, entity, least, k), year, year, nothing)):
            part = rows.select(F.lit(report).alias("report"), low.alias("from_year"), high.alias("to_year"),
                               F.col(entity).alias("name"), "total_races", "total_points", "average_points",
                               rank.cast("int").alias("rank"))
            out = part if out is None else out.unionByName(part)
    name = layers.presentation(PUBLISHED)
    TB.overwrite_table(out, name)
    return layers.spark.table(name)


def publish_reports(spark: SparkSession, source_dir: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """All dominance reports, from the scored finishes that the loads of every delivery stored."""
    return publish_reports_into(P.replay(spark, source_dir, None, data_source, rr=False, calculated=True))
