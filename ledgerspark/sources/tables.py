"""Stored tables: one Parquet data set per table under a base folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, folder: str, names: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows landing under ``folder`` in Parquet files, or
    folders of part files, whose name matches ``names``."""
    path = f"{folder.rstrip('/')}/{names}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only if it is named by a pattern, so the last letter becomes one.
    return reader.parquet(path if re.search(r"[*?\[{]", names) else f"{path[:-1]}[{path[-1]}]")
