"""Categorisation jobs over the stored ledger and rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import merchants, rules
from ledgerspark.plans import common
from ledgerspark.session import output_dir
from ledgerspark.sources.sinks import write_ledger


def rules_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category from exact merchant-key rules for every row."""
    return rules.rules_exact(common.table(spark, base_dir, "ledger"),
                             common.table(spark, base_dir, "merchant_rules"))


def rules_substring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First substring merchant rule of Uncategorized rows without an exact rule."""
    return rules.rules_substring(common.table(spark, base_dir, "ledger"),
                                 common.table(spark, base_dir, "merchant_rules"))


def rules_keyword_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword labels for Uncategorized rows no merchant rule matches."""
    return rules.keyword_fallback(common.ledger(spark, base_dir), common.table(spark, base_dir, "merchant_rules"),
                                  common.table(spark, base_dir, "declared_accounts"))


def inflow_correction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories after correcting unverified non-card inflows."""
    return rules.inflow_correction(common.ledger(spark, base_dir),
                                   common.table(spark, base_dir, "declared_accounts"))


def _swept(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules.auto_categorize(common.ledger(spark, base_dir), common.table(spark, base_dir, "merchant_rules"),
                                 common.table(spark, base_dir, "declared_accounts"))


def auto_categorize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category of every row after the automatic sweep, and whether it changed."""
    return _swept(spark, base_dir).select("seq", "txn_id", "category", "changed")


def smart_rules_apply_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories after the conditional keyword rules."""
    out = rules.smart_rules_apply(common.table(spark, base_dir, "ledger"),
                                  common.table(spark, base_dir, "smart_rules"))
    return out.select("seq", "category")


def smart_rule_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows matched and category changes caused per conditional rule."""
    return rules.smart_rule_counts(common.table(spark, base_dir, "ledger"),
                                   common.table(spark, base_dir, "smart_rules"))


def history_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncategorized rows filled from labelled history by merchant."""
    return rules.history_backfill(common.table(spark, base_dir, "ledger"), common.table(spark, base_dir, "history"))


def assign_merchants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories after applying merchant assignments to all rows."""
    return rules.assign_merchants(common.table(spark, base_dir, "ledger"),
                                  common.table(spark, base_dir, "merchant_rules"))


def uncategorized_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed total and count of Uncategorized rows per merchant key."""
    return rules.uncategorized_groups(common.table(spark, base_dir, "ledger"))


def ledger_sweep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-up maintenance: automatic sweep, then conditional rules, over
    the whole ledger; the result is written as a new ledger and returned as
    read back."""
    swept = _swept(spark, base_dir).drop("changed")
    final = rules.smart_rules_apply(swept, common.table(spark, base_dir, "smart_rules"))
    return write_ledger(final, output_dir(spark, "ledger_sweep"))


def merchant_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which merchant each merchant key means, with the rows that have both."""
    return merchants.merchant_resolution(common.table(spark, base_dir, "ledger"))
