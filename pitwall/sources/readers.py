"""Readers for every way a feed or table can arrive.

Delivered feeds come either as files in their native format inside a dated
folder (``<root>/<file_date>/circuits.csv``, ``.../lap_times/*.csv``,
``.../qualifying/`` ...) or, once collected, as one columnar table per feed
with a ``file_date`` column.  Both are read with the feed's declared schema,
never by inference, so a load costs one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.feeds import Feed


#: Delivered CSV files double a quote within quotes, and tell a missing value (nothing) from an empty text (``""``): a missing one
#: reads as this character, which no text holds, and is then NULL.
CSV_OPTIONS = {"escape": '"', "lineSep": "\n", "nullValue": "\0"}


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType | str,
                         header: bool = True) -> DataFrame:
    """CSV read by position against a declared schema (header line skipped); quoted texts may span lines."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, header=header, multiLine=True).csv(path)


def read_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType | str) -> DataFrame:
    """Many headerless CSV files matched by a glob, read as one DataFrame; large files are split, so no text may span lines."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, header=False).csv(pattern)


def read_csv_untyped(spark: SparkSession, uri: str) -> DataFrame:
    """CSV with neither schema nor header option: string columns ``_c0..``; a header is data."""
    return spark.read.csv(uri)


def read_csv_infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header whose column types are inferred in an extra pass."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line against a declared (possibly nested) schema."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON documents spanning lines; a folder of such files reads as one table.

    A multi-line document cannot be split, so parallelism comes from the number
    of files in the folder.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema (fields sorted, integers BIGINT, dates text)."""
    return spark.read.json(path)


def read_delivered_files(spark: SparkSession, landing_root: str, file_date: str, feed: Feed) -> DataFrame:
    """One feed of one delivery from its dated folder, in the feed's native format."""
    base = f"{landing_root.rstrip('/')}/{file_date}/{feed.path}"
    if feed.file_format == "csv":
        if feed.name == "lap_times":
            return read_csv_glob(spark, f"{base}/*.csv", feed.schema)
        return read_csv_with_schema(spark, base, feed.schema, header=feed.header)
    if feed.multiline:
        return read_json_multiline(spark, base, feed.schema)
    return read_json_lines(spark, base, feed.schema)


class FeedStore:
    """Raw feeds kept as one columnar table per feed, each row tagged with its delivery.

    ``source_dir`` holds ``<feed>.parquet`` for every feed.  Reads apply the
    declared schema, and a delivery filter on ``file_date`` is pushed into the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str, file_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.file_format = file_format

    def path(self, feed: Feed | str) -> str:
        name = feed if isinstance(feed, str) else feed.name
        return f"{self.source_dir}/{name}.{self.file_format}"

    def all_rows(self, feed: Feed) -> DataFrame:
        """Every delivered row of a feed, typed as declared, with ``file_date``."""
        schema = T.StructType(feed.schema.fields + [T.StructField("file_date", T.StringType())])
        return self.spark.read.schema(schema).format(self.file_format).load(self.path(feed))

    def delivery(self, feed: Feed, file_date: str) -> DataFrame:
        """The rows of one delivery, without the ``file_date`` tag."""
        return self.all_rows(feed).filter(F.col("file_date") == F.lit(file_date)).drop("file_date")

    def up_to(self, feed: Feed, file_date: str | None) -> DataFrame:
        """Rows of every delivery up to and including ``file_date`` (all when None)."""
        df = self.all_rows(feed)
        if file_date is not None:
            df = df.filter(F.col("file_date") <= F.lit(file_date))
        return df

    def delivery_dates(self, up_to: str | None = None) -> list[str]:
        """Delivery dates in ascending order.

        Dimensions are delivered whole in every delivery, so the circuits feed
        lists every delivery.  The set is one value per delivery (a handful per
        year), so it is collected to drive the per-delivery load loop.
        """
        from pitwall.sources.feeds import CIRCUITS
        df = self.all_rows(CIRCUITS).select("file_date").distinct()
        if up_to is not None:
            df = df.filter(F.col("file_date") <= F.lit(up_to))
        return sorted(r.file_date for r in df.collect())

    def latest_delivery(self) -> str:
        from pitwall.sources.feeds import CIRCUITS
        return self.all_rows(CIRCUITS).agg(F.max("file_date")).first()[0]


class LandingStore:
    """Feeds read from dated delivery folders in their native formats.

    Offers the same ``delivery`` / ``delivery_dates`` interface as
    :class:`FeedStore`, so every load job can read either.  The delivery dates
    are those of the folders that hold circuits, which every delivery brings, unless the caller gives them.
    """

    def __init__(self, spark: SparkSession, landing_root: str, dates: list[str] | None = None):
        self.spark = spark
        self.landing_root = landing_root.rstrip("/")
        self.dates = self._delivered_dates() if dates is None else sorted(dates)

    def _delivered_dates(self) -> list[str]:
        from pitwall.sources.feeds import CIRCUITS
        files = self.spark.read.format("binaryFile").load(f"{self.landing_root}/*/{CIRCUITS.path}")
        found = files.select(F.regexp_extract("path", f"([^/]+)/{CIRCUITS.path}", 1).alias("file_date")).distinct()
        return sorted(r.file_date for r in found.collect())

    def delivery(self, feed: Feed, file_date: str) -> DataFrame:
        return read_delivered_files(self.spark, self.landing_root, file_date, feed)

    def delivery_dates(self, up_to: str | None = None) -> list[str]:
        return [d for d in self.dates if up_to is None or d <= up_to]

    def latest_delivery(self) -> str:
        return self.dates[-1]
