"""Typed view of the stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import read_table

# Stored flag texts (trimmed, lower-cased) that mean "user confirmed".
VERIFIED_TRUE_TEXTS = ["true", "1", "1.0", "yes"]

LEDGER_COLUMNS = [
    "seq", "txn_id", "txn_date", "description", "amount", "category",
    "person", "account", "dismissed", "verified", "confidence",
]


def decode_verified(raw: Column) -> Column:
    """Boolean verified flag from its stored text; anything unknown is false."""
    return F.coalesce(F.lower(F.trim(raw)).isin(VERIFIED_TRUE_TEXTS), F.lit(False))


def decode_dismissed(raw: Column) -> Column:
    """Dismissed suggestions as a list: comma-split, trimmed, no blanks or
    ``nan``, first occurrence kept; never null."""
    pieces = F.transform(F.split(raw, ","), lambda x: F.trim(x))
    kept = F.filter(pieces, lambda x: (x != "") & (x != "nan"))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def ledger_scan(raw: DataFrame) -> DataFrame:
    """Typed ledger rows: every stored row, with the verified flag and the
    dismissed list decoded and all other columns unchanged."""
    cols = set(raw.columns)
    out = raw
    if "account" not in cols:
        out = out.withColumn("account", F.lit(None).cast("string"))
    if "dismissed" not in cols:
        out = out.withColumn("dismissed", F.lit(None).cast("string"))
    if "verified" not in cols:
        out = out.withColumn("verified", F.lit(None).cast("string"))
    if "confidence" not in cols:
        out = out.withColumn("confidence", F.lit(None).cast("double"))
    return out.select(
        "seq", "txn_id", "txn_date", "description", "amount", "category",
        "person", "account",
        decode_dismissed(F.col("dismissed")).alias("dismissed"),
        decode_verified(F.col("verified")).alias("verified"),
        "confidence",
    )


def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and decode the stored ledger table."""
    return ledger_scan(read_table(spark, base_dir, "ledger"))
