"""Shared inputs of the jobs: decoded ledger, taxonomy, enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.scope import as_one_profile, complete_months, scoped_ledger
from ledgerspark.operators.taxonomy import enrich, taxonomy_merge
from ledgerspark.session import setting
from ledgerspark.sources.ledger import read_ledger
from ledgerspark.sources.tables import read_table


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ledger, decoded."""
    return read_ledger(spark, base_dir)


def reported_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger rows that reports cover: those in the configured months,
    with all profiles merged into one if the settings say so."""
    start, end = setting(spark, "report_start"), setting(spark, "report_end")
    out = ledger(spark, base_dir)
    if start or end:
        out = scoped_ledger(out, start or None, end or None)
    return as_one_profile(out) if setting(spark, "profiles") == "all" else out


def taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The effective taxonomy (saved rows and defaults)."""
    return taxonomy_merge(read_table(spark, base_dir, "taxonomy"))


def rows(spark: SparkSession, base_dir: str, with_merchant: bool = False) -> DataFrame:
    """Dated rows of known persons with month and flow (and merchant key)."""
    return enrich(reported_ledger(spark, base_dir), taxonomy(spark, base_dir), with_merchant)


def months(spark: SparkSession, base_dir: str, rows_df: DataFrame | None = None) -> DataFrame:
    """Ranked complete months per person at the configured as-of day,
    derived from ``rows_df`` (enriched rows) when given."""
    source = rows_df if rows_df is not None else reported_ledger(spark, base_dir)
    return complete_months(source, setting(spark, "as_of"))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir``."""
    return read_table(spark, base_dir, name)
