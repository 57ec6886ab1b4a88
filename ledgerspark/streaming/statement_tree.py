"""Statement files imported from a folder tree in repeated runs.

Files lie at ``<root>/<drop>/users/<person>/raw/<folder>/<file>.csv``, where
``<drop>`` is the number of the upload. A run streams the files that no
earlier run has read into a log, each exactly once, and leaves them in place.
Everything else is computed from the log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.merge import upsert_last_wins
from ledgerspark.sources import statements as st
from ledgerspark.sources.sinks import write_once

FILE = "file_id bigint, path string, content string, run int"


def decoded_path(path: Column) -> Column:
    """A file path without the escapes that Spark puts into it."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """(file_id, path, content, run): every file read so far and the run that read it."""
    try:
        return spark.read.schema(FILE).parquet(f"{state_dir.rstrip('/')}/files")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILE)


def read_new_files(spark: SparkSession, root: str, state_dir: str) -> int:
    """Log the files that have come since the last run; returns the number of this run."""
    run = 1 + (file_log(spark, state_dir).agg(F.max("run")).first()[0] or 0)

    def part(group: int) -> Column:
        return F.regexp_extract(decoded_path(F.col("file_path")), r"/(\d+)/(users/[^/]+/raw/[^/]+/[^/]+)$", group)

    # Files may carry an old date, and are new all the same.
    files = (spark.readStream.schema("value string").option("wholetext", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[cC][sS][vV]").option("maxFileAge", "36500d").format("text").load(root)
             .select("value", "_metadata.file_path"))
    state = state_dir.rstrip("/")
    (files.select(part(1).try_cast("bigint").alias("file_id"), part(2).alias("path"), F.col("value").alias("content"),
                  F.lit(run).alias("run"))
     .writeStream.format("parquet").option("path", f"{state}/files").option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return run


def parsed_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The eligible files, their rows, and the files that cannot be imported."""
    scanned = st.statement_scan(files)
    layouts = st.statement_layouts(scanned)
    return scanned, st.statement_rows(scanned, layouts), st.statement_rejects(scanned, layouts)


def merge_run(ledger: DataFrame, files: DataFrame, label) -> DataFrame:
    """``ledger`` after the files of one run; of several rows with one id the
    last stays. ``label`` turns parsed rows into ledger rows."""
    return upsert_last_wins(ledger, label(parsed_files(files)[1]), [F.col("seq")], [F.col("file_id"), F.col("line")])


def import_report(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """What each eligible file brought: (file_id, run, status, rows,
    new_rows, total). ``new_rows`` are neither in ``ledger`` nor in a file
    imported before; card rows count as money out in ``total``."""
    scanned, rows, rejects = parsed_files(files)
    amount = F.when(F.col("is_card"), -F.abs("amount")).otherwise(F.col("amount"))
    # Both summaries read the parsed rows, so the files are parsed once.
    rows = write_once(rows.select("file_id", "txn_id", amount.alias("amount")).join(files.select("file_id", "run"), "file_id"),
                      "imported-rows")
    first = (rows.groupBy("txn_id").agg(F.min(F.struct("run", "file_id"))["file_id"].alias("file_id"))
             .join(ledger.select("txn_id").distinct(), "txn_id", "left_anti").groupBy("file_id").agg(F.count("*").alias("new_rows")))
    totals = rows.groupBy("file_id").agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
    rejected = rejects.select("file_id", F.lit("rejected").alias("status"))
    return (scanned.select("file_id").join(files.select("file_id", "run"), "file_id").join(rejected, "file_id", "left")
            .join(totals, "file_id", "left").join(first, "file_id", "left")
            .select("file_id", "run", F.coalesce("status", F.lit("imported")).alias("status"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "new_rows")],
                    F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total")))
