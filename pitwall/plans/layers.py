"""The raw, processed and presentation databases under one storage root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitwall.session import list_folders_in_few_tasks, new_run_dir, run_suffix


@dataclass
class Layers:
    """Names and locations of the three layers.

    ``root`` is a folder every executor can reach; each layer's managed
    tables live under ``<root>/<layer>``.
    """

    spark: SparkSession
    root: str
    raw_db: str = "f1_raw"
    processed_db: str = "f1_processed"
    presentation_db: str = "f1_presentation"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lakehouse") -> "Layers":
        """Layers with unique database names under a new folder of the shared root."""
        suffix = run_suffix()
        layers = cls(spark, new_run_dir(spark, name), f"f1_raw_{suffix}", f"f1_processed_{suffix}",
                     f"f1_presentation_{suffix}")
        layers.create()
        return layers

    def location(self, layer: str) -> str:
        """The folder of a layer's tables."""
        return f"{self.root.rstrip('/')}/{layer}"

    def create(self) -> None:
        """Creates the three databases at their locations if absent."""
        list_folders_in_few_tasks(self.spark)
        for db, layer in ((self.raw_db, "raw"), (self.processed_db, "processed"),
                          (self.presentation_db, "presentation")):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.location(layer)}'")

    def reset(self) -> None:
        """Drops and recreates the processed and presentation layers before a full reload."""
        for db in (self.processed_db, self.presentation_db):
            self.spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        self.create()

    def processed(self, table: str) -> str:
        return f"{self.processed_db}.{table}"

    def presentation(self, table: str) -> str:
        return f"{self.presentation_db}.{table}"

    def raw(self, table: str) -> str:
        return f"{self.raw_db}.{table}"
