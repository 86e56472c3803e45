"""Loading deliveries into the processed layer.

Dimensions (circuits, races, constructors, drivers) are delivered whole and
replace their table.  Facts (results, pit stops, lap times, qualifying) are
upserted by key into tables partitioned by race, in ranges of ids, rewriting only
the partitions a delivery touches.  Deliveries are loaded one at a time in date order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables as TB
from pitwall.plans.layers import Layers
from pitwall.plans.shaping import DEFAULT_SOURCE, processed_columns, processed_rows
from pitwall.session import run_together
from pitwall.sources import feeds as FD
from pitwall.sources.readers import FeedStore, LandingStore


def delivery_rows(store: FeedStore, feed: FD.Feed, file_date: str, data_source: str = DEFAULT_SOURCE,
                  clock: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Processed rows one delivery writes for a feed."""
    raw = store.delivery(feed, file_date)
    return processed_rows(feed, raw, data_source, file_date, clock, tasks).select(*processed_columns(feed))


def ingest_feed(layers: Layers, store: FeedStore, feed: FD.Feed, file_date: str,
                data_source: str = DEFAULT_SOURCE, clock: Column | None = None) -> None:
    """Loads one feed of one delivery: replace a dimension, upsert a fact."""
    rows = delivery_rows(store, feed, file_date, data_source, clock, TB.write_tasks(layers.spark))
    name = layers.processed(feed.table)
    if feed.load == "replace":
        TB.overwrite_table(rows, name, feed.partition)
    else:
        partition = TB.race_partition(layers.spark, name)
        TB.upsert_into_table(TB.with_race_range(rows) if partition == TB.RACE_RANGE else rows, name, feed.keys, partition,
                             partition_follows_key="race_id" in feed.keys)


def processed_table(layers: Layers, feed: FD.Feed) -> DataFrame:
    """A processed table in its documented column order (partition columns are stored last)."""
    return layers.spark.table(layers.processed(feed.table)).select(*processed_columns(feed))


def load_feed_deliveries(layers: Layers, store: FeedStore, feed: FD.Feed, up_to: str | None = None,
                         data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loads every delivery of one feed up to ``up_to`` in date order; returns the table."""
    for file_date in store.delivery_dates(up_to):
        ingest_feed(layers, store, feed, file_date, data_source)
    return processed_table(layers, feed)


def ingest_feeds(layers: Layers, store: FeedStore, file_date: str, data_source: str = DEFAULT_SOURCE) -> None:
    """Loads all eight feeds of one delivery at the same time, each into its own table."""
    def load(feed: FD.Feed) -> None:
        try:
            ingest_feed(layers, store, feed, file_date, data_source)
        except Exception as error:
            error.add_note(f"while loading {feed.name} of delivery {file_date}")
            raise
    run_together(layers.spark, *[partial(load, feed) for feed in FD.ALL_FEEDS])


def ingest_delivery_into(layers: Layers, store: FeedStore, file_date: str,
                         data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loads all eight feeds of one delivery and reports each table's size.

    A failing feed is raised when the others have been loaded; their tables stay.
    A date without a delivery is rejected before any table changes.
    """
    if file_date not in store.delivery_dates():
        raise ValueError(f"no delivery of {file_date}")
    try:
        ingest_feeds(layers, store, file_date, data_source)
    except Exception as error:
        raise RuntimeError(f"loading delivery {file_date} failed {' '.join(getattr(error, '__notes__', []))}".rstrip()) from error
    return table_counts(layers, file_date)


def table_counts(layers: Layers, file_date: str) -> DataFrame:
    """Rows each processed table holds, and how many the delivery wrote."""
    parts = []
    for feed in FD.ALL_FEEDS:
        t = layers.spark.table(layers.processed(feed.table))
        written = (F.count_if(F.col("file_date") == F.lit(file_date)) if "file_date" in t.columns
                   else F.count(F.lit(1)))
        parts.append(t.agg(F.lit(feed.table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                           written.alias("rows_written_by_delivery")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_contents(layers: Layers) -> DataFrame:
    """Rows, NULL values and characters of text in each processed table, load columns left out, to compare two loads by."""
    out = None
    for feed in FD.ALL_FEEDS:
        table = processed_table(layers, feed).drop("ingestion_date", "data_source", "file_date")
        texts = [F.length(f.name) for f in table.schema if f.dataType.typeName() == "string"]
        total = lambda values: F.coalesce(F.sum(sum((F.coalesce(v, F.lit(0)) for v in values), F.lit(0)).cast("bigint")), F.lit(0))
        part = table.agg(F.lit(feed.table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                         total([F.col(c).isNull().cast("int") for c in table.columns]).alias("null_count"), total(texts).alias("text_length"))
        out = part if out is None else out.unionByName(part)
    return out


def load_files_into(layers: Layers, store: LandingStore, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loads the CSV and JSON files of every delivery folder, in date order, into the processed tables; returns their contents in figures."""
    for file_date in store.delivery_dates():
        ingest_delivery_into(layers, store, file_date, data_source)
    return table_contents(layers)


def bootstrap_processed(layers: Layers, store: FeedStore, up_to: str, data_source: str = DEFAULT_SOURCE) -> None:
    """Writes the processed layer as it stands after ``up_to`` in one pass per table.

    Equal to loading every delivery up to ``up_to`` one by one, but each table
    is written once, from the state computed over all those deliveries.
    """
    from pitwall.plans.state import dimension_state, fact_state

    def write(feed: FD.Feed) -> None:
        df = (dimension_state(store, feed, up_to, data_source) if feed.load == "replace"
              else TB.with_race_range(fact_state(store, feed, up_to, data_source, tasks=TB.write_tasks(layers.spark))))
        TB.overwrite_table(df, layers.processed(feed.table), feed.partition)
    run_together(layers.spark, *[partial(write, feed) for feed in FD.ALL_FEEDS])


# ---------------------------------------------------------------- variants of the results load

REPLACE_RACES_COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "position", "position_text",
                         "points", "laps", "data_source", "file_date", "ingestion_date"]


def replace_races(layers: Layers, store: FeedStore, up_to: str | None = None, data_source: str = DEFAULT_SOURCE,
                  drop_then_append: bool = False, table: str = "results_by_race") -> DataFrame:
    """Results load that replaces each delivered race's partition instead of merging rows.

    With ``drop_then_append`` every incoming partition is dropped and the
    delivery appended; otherwise the delivery overwrites its partitions
    dynamically.  Both leave races absent from a delivery untouched.
    """
    name = layers.processed(table)
    for file_date in store.delivery_dates(up_to):
        rows = delivery_rows(store, FD.RESULTS, file_date, data_source, tasks=TB.write_tasks(layers.spark))
        if drop_then_append:
            TB.drop_partitions_append(rows, name, "race_id")
        else:
            TB.overwrite_partitions(rows, name, "race_id")
    return layers.spark.table(name).select(*REPLACE_RACES_COLUMNS)


# ---------------------------------------------------------------- queries

def _one_delivery(spark: SparkSession, source_dir: str, feed: FD.Feed, file_date: str | None,
                  data_source: str) -> DataFrame:
    store = FeedStore(spark, source_dir)
    layers = Layers.fresh(spark, f"ingest-{feed.name}")
    ingest_feed(layers, store, feed, file_date or store.latest_delivery(), data_source)
    return processed_table(layers, feed)


def ingest_circuits(spark: SparkSession, source_dir: str, file_date: str | None = None,
                    data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Replaces the processed circuits table with one delivery (default the latest)."""
    return _one_delivery(spark, source_dir, FD.CIRCUITS, file_date, data_source)


def ingest_races(spark: SparkSession, source_dir: str, file_date: str | None = None,
                 data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Replaces the processed races table, partitioned by season, with parsed start times."""
    return _one_delivery(spark, source_dir, FD.RACES, file_date, data_source)


def ingest_constructors(spark: SparkSession, source_dir: str, file_date: str | None = None,
                        data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Replaces the processed constructors table with one delivery."""
    return _one_delivery(spark, source_dir, FD.CONSTRUCTORS, file_date, data_source)


def ingest_drivers(spark: SparkSession, source_dir: str, file_date: str | None = None,
                   data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Replaces the processed drivers table, the name parts joined into one full name."""
    return _one_delivery(spark, source_dir, FD.DRIVERS, file_date, data_source)


def _all_deliveries(spark: SparkSession, source_dir: str, feed: FD.Feed, up_to: str | None,
                    data_source: str) -> DataFrame:
    store = FeedStore(spark, source_dir)
    layers = Layers.fresh(spark, f"ingest-{feed.name}")
    return load_feed_deliveries(layers, store, feed, up_to, data_source)


def ingest_results(spark: SparkSession, source_dir: str, up_to: str | None = None,
                   data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Upserts every results delivery up to ``up_to`` in date order."""
    return _all_deliveries(spark, source_dir, FD.RESULTS, up_to, data_source)


def ingest_pit_stops(spark: SparkSession, source_dir: str, up_to: str | None = None,
                     data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Upserts every pit-stop delivery up to ``up_to`` in date order."""
    return _all_deliveries(spark, source_dir, FD.PIT_STOPS, up_to, data_source)


def ingest_lap_times(spark: SparkSession, source_dir: str, up_to: str | None = None,
                     data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Upserts every lap-time delivery up to ``up_to`` in date order."""
    return _all_deliveries(spark, source_dir, FD.LAP_TIMES, up_to, data_source)


def ingest_qualifying(spark: SparkSession, source_dir: str, up_to: str | None = None,
                      data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Upserts every qualifying delivery up to ``up_to``; a row whose race changed moves partition."""
    return _all_deliveries(spark, source_dir, FD.QUALIFYING, up_to, data_source)


def ingest_delivery(spark: SparkSession, source_dir: str, file_date: str | None = None,
                    data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Loads all eight feeds of one delivery (default the latest) onto the earlier ones.

    The layer as it stood before the delivery is written first in one pass per
    table, then the delivery is loaded feed by feed.
    """
    store = FeedStore(spark, source_dir)
    dates = store.delivery_dates()
    target = file_date or dates[-1]
    earlier = [d for d in dates if d < target]
    layers = Layers.fresh(spark, "ingest-delivery")
    if earlier:
        bootstrap_processed(layers, store, earlier[-1], data_source)
    return ingest_delivery_into(layers, store, target, data_source)


def ingest_results_replace_races(spark: SparkSession, source_dir: str, up_to: str | None = None,
                                 data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Results load replacing, per delivery, every race partition the delivery holds."""
    layers = Layers.fresh(spark, "replace-races")
    return replace_races(layers, FeedStore(spark, source_dir), up_to, data_source)


def drop_partitions_append(spark: SparkSession, source_dir: str, up_to: str | None = None,
                           data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Results load dropping each delivered race partition, then appending the delivery."""
    layers = Layers.fresh(spark, "drop-append")
    return replace_races(layers, FeedStore(spark, source_dir), up_to, data_source, drop_then_append=True)
