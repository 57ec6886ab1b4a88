"""Writers for ledgers and job results.

Every writer targets a new folder and fails rather than overwrite, so a
job never rewrites the data it reads and a re-run of a stage is explicit.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_of
from ledgerspark.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return it read back,
    which also cuts the lineage of the written plan. With ``partition_by``
    the rows are gathered by those columns first, so a folder gets few files;
    large folders are split over several tasks."""
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared
    checkpoint folder and return it read back, so that a job which uses it
    several times computes it once."""
    return write_table(df, f"{checkpoint_dir(df.sparkSession)}/intermediate/{name}-{uuid.uuid4().hex}")


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write a typed ledger partitioned by month (undated rows in their own
    partition), so month-bounded reports prune whole folders."""
    out = ledger.withColumn("month", F.coalesce(month_of(F.col("txn_date")), F.lit("undated")))
    return write_table(out, path, ["month"]).drop("month")


class StagedRun:
    """The written tables of one long run under ``folder``.

    Each stage is written to a folder of its own and then noted as finished.
    A run that is started again on the same folder reads the finished stages
    back and goes on with the next one; what a broken attempt left is never
    read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _finished(self, name: str) -> str | None:
        try:
            note = self.spark.read.schema("path string").parquet(f"{self.folder}/finished/{name}").first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return note and note["path"]

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of stage ``name``, built only if no earlier attempt has
        finished it."""
        path = self._finished(name)
        if path is None:
            path = f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
            write_table(build(), path)
            self.spark.range(1).selectExpr(f"'{path}' AS path").write.mode("append").parquet(f"{self.folder}/finished/{name}")
        return self.spark.read.parquet(path)
