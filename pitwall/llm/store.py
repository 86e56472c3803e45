"""Intermediate tables of the corpus operators, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor depend on its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
