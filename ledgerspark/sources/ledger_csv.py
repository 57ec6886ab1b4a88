"""Ledgers kept as headed CSV files, one or more per install."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.ordering import global_row_number
from ledgerspark.sources.ledger import decode_dismissed, decode_verified

# Header names and the ledger columns they hold. Old installs lack the last three.
COLUMNS = {"Transaction_ID": "txn_id", "Date": "txn_date", "Description": "description", "Amount": "amount",
           "Category": "category", "Person": "person", "Account": "account", "Dismissed_Categories": "dismissed",
           "Verified": "verified"}
MISSING_ACCOUNT = "Legacy Account"


def file_headers(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Header line -> files that start with it. A header line consists of
    known column names only, so no row can be taken for one."""
    names = F.split(F.regexp_replace("value", "^﻿|\r$", ""), ",")
    known = F.array(*map(F.lit, COLUMNS))
    lines = (spark.read.text(root, recursiveFileLookup=True, pathGlobFilter="*.csv").select("value", "_metadata.file_path")
             .where(F.array_contains(names, "Transaction_ID") & (F.size(F.array_except(names, known)) == 0)))
    found = lines.groupBy(F.array_join(names, ",").alias("header")).agg(F.sort_array(F.collect_set("file_path")).alias("files"))
    return {r["header"]: r["files"] for r in found.collect()}


def read_csv_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the CSV ledgers under ``root`` as one typed ledger,
    numbered by file path and place in the file.

    Empty text is null, all other text stays as it is, line breaks in quotes
    included. Where a file lacks a column, its rows get Legacy Account, no
    dismissed suggestions, and are not verified."""
    rows = None
    for header, files in file_headers(spark, root).items():
        columns = [COLUMNS[name] for name in header.split(",")]
        part = (spark.read.schema(", ".join(f"{c} string" for c in columns))
                .csv([f.replace("%20", " ") for f in files], header=True, multiLine=True, escape='"', emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .select(*columns, F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")))
        for c in columns:
            part = part.withColumn(c, F.nullif(c, F.lit("")))
        if "account" not in columns:
            part = part.withColumn("account", F.lit(MISSING_ACCOUNT))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        raise FileNotFoundError(f"no CSV ledger under {root}")
    for c in ("dismissed", "verified"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    return global_row_number(rows, [F.col("file"), F.col("place")], "seq").select(
        F.col("seq").cast("bigint").alias("seq"), "txn_id", F.to_date("txn_date", "yyyy-MM-dd").alias("txn_date"), "description",
        F.col("amount").cast("decimal(18,2)").alias("amount"), "category", "person", "account",
        decode_dismissed(F.col("dismissed")).alias("dismissed"), decode_verified(F.col("verified")).alias("verified"))
