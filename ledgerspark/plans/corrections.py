"""Correction and data-quality jobs: edits, conflicts, duplicates, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import edits, quality
from ledgerspark.plans import common
from ledgerspark.session import output_dir
from ledgerspark.sources.sinks import write_ledger, write_table


def confirm_propagate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger after confirm edits with propagation to the same merchant and person."""
    out = edits.confirm_propagate(common.ledger(spark, base_dir), common.table(spark, base_dir, "edits"))
    return out.select("seq", "category", "verified")


def learn_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant rules after learning from confirm edits."""
    return edits.learn_rules(common.table(spark, base_dir, "ledger"), common.table(spark, base_dir, "edits"),
                             common.table(spark, base_dir, "merchant_rules"))


def rule_book_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant rules rebuilt from all decisions and written, with the ledger
    rows that each covers and could still label."""
    ledger = common.table(spark, base_dir, "ledger")
    rules = write_table(edits.rebuilt_rules(ledger, common.table(spark, base_dir, "edits"),
                                            common.table(spark, base_dir, "merchant_rules")),
                        output_dir(spark, "merchant_rules"))
    return edits.rule_reach(ledger, rules)


def recategorize_scope_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger after scoped recategorisations (single row, year or all time)."""
    out = edits.recategorize_scope(common.ledger(spark, base_dir), common.table(spark, base_dir, "edits"))
    return out.select("seq", "category", "verified")


def dismiss_suggestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dismissed-suggestion lists after the stored dismiss edits."""
    out = edits.dismiss_suggestion(common.ledger(spark, base_dir), common.table(spark, base_dir, "edits"))
    return out.select("seq", "dismissed")


def apply_edit_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stored batch of edits: write the new ledger and the learned
    merchant rules; return the new ledger."""
    ledger = common.ledger(spark, base_dir)
    batch = common.table(spark, base_dir, "edits")
    rules = common.table(spark, base_dir, "merchant_rules")
    write_table(edits.learn_rules(ledger, batch, rules, all_time=True), output_dir(spark, "merchant_rules"))
    return write_ledger(edits.apply_edit_batch(ledger, batch), output_dir(spark, "ledger_edited"))


def category_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants carrying several categories that are not allowed to."""
    return quality.category_conflicts(common.table(spark, base_dir, "ledger"),
                                      common.table(spark, base_dir, "multi_category_merchants"))


def conflict_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First eight categorised rows of each conflicting merchant."""
    ledger = common.table(spark, base_dir, "ledger")
    conflicts = quality.category_conflicts(ledger, common.table(spark, base_dir, "multi_category_merchants"))
    return quality.conflict_samples(ledger, conflicts)


def conflict_resolve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move each conflicting merchant to its most used category, write the
    changed ledger and the upserted merchant rules; return (seq, category)."""
    ledger = common.ledger(spark, base_dir)
    conflicts = quality.category_conflicts(ledger, common.table(spark, base_dir, "multi_category_merchants"))
    targets = quality.conflict_targets(conflicts).select("merchant", F.col("target").alias("category"))
    write_table(quality.upsert_rules(common.table(spark, base_dir, "merchant_rules"), targets),
                output_dir(spark, "merchant_rules"))
    written = write_ledger(quality.conflict_resolve(ledger, conflicts), output_dir(spark, "ledger_resolved"))
    return written.select("seq", "category")


def duplicate_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of probable duplicate rows with the row to keep marked."""
    return quality.duplicate_candidates(common.table(spark, base_dir, "ledger"))


def duplicate_remove_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger without the rows chosen for removal among duplicates."""
    ledger = common.table(spark, base_dir, "ledger")
    out = quality.duplicate_remove(ledger, quality.duplicate_candidates(ledger))
    return out.select("seq", "txn_id")


def ledger_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest row per transaction id (a re-import overwrites)."""
    out = quality.ledger_upsert(common.table(spark, base_dir, "ledger"))
    return out.select("txn_id", "seq", "txn_date", "amount", "category", "person", "account")


def ledger_append_new_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per (transaction id, person) (existing rows keep priority)."""
    out = quality.ledger_append_new(common.table(spark, base_dir, "ledger"))
    return out.select("txn_id", "person", "seq", "rows_in_group")
