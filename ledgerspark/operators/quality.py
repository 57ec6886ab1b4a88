"""Data quality: category conflicts, duplicate detection and ledger merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import merchant_key
from ledgerspark.operators.ordering import global_row_number
from ledgerspark.operators.rules import effective_merchant_rules
from ledgerspark.operators.taxonomy import UNCATEGORIZED


def _categorized(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("category").isNotNull() & (F.col("category") != UNCATEGORIZED))
            .withColumn("merchant", merchant_key(F.col("description"))))


def category_conflicts(ledger: DataFrame, multi: DataFrame) -> DataFrame:
    """Merchants whose categorised rows carry two or more categories (and are
    not allowed to), with the row count per category."""
    allowed = multi.select(F.upper(F.trim("merchant")).alias("merchant")).distinct()
    counts = _categorized(ledger).groupBy("merchant", "category").agg(F.count("*").alias("rows"))
    many = counts.groupBy("merchant").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2)
    bad = many.join(allowed, "merchant", "left_anti").select("merchant")
    return counts.join(bad, "merchant", "left_semi")


def conflict_samples(ledger: DataFrame, conflicts: DataFrame, k: int = 8) -> DataFrame:
    """First ``k`` categorised rows (by seq) of each conflicting merchant."""
    rows = _categorized(ledger).join(conflicts.select("merchant").distinct(), "merchant", "left_semi")
    w = Window.partitionBy("merchant").orderBy("seq")
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("merchant", "rank", "seq", "txn_id", "category")


def conflict_targets(conflicts: DataFrame) -> DataFrame:
    """Per conflicting merchant: its most used category (ties to the
    smallest category text)."""
    return conflicts.groupBy("merchant").agg(
        F.min_by("category", F.struct(F.negative(F.col("rows")), F.col("category"))).alias("target"))


def conflict_resolve(ledger: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Ledger with every non-Uncategorized row (null included) of a
    conflicting merchant moved to that merchant's target category; the
    verified flag is unchanged."""
    targets = conflict_targets(conflicts)
    keyed = ledger.withColumn("merchant", merchant_key(F.col("description")))
    j = keyed.join(targets, "merchant", "left")
    move = F.col("target").isNotNull() & ~F.col("category").eqNullSafe(F.lit(UNCATEGORIZED))
    return j.withColumn("category", F.when(move, F.col("target")).otherwise(F.col("category"))) \
        .drop("target", "merchant")


def upsert_rules(rules: DataFrame, learned: DataFrame) -> DataFrame:
    """Merchant rules with ``learned`` (merchant, category) upserted:
    existing keys keep their position and take the new value; new keys are
    appended after the last position in merchant order."""
    existing = effective_merchant_rules(rules)
    j = existing.join(learned.withColumnRenamed("category", "_new"), "merchant", "full_outer")
    old = j.where(F.col("rule_order").isNotNull()).select(
        "merchant", "rule_order", F.coalesce("_new", "rule_category").alias("category"))
    base = existing.agg(F.coalesce(F.max("rule_order"), F.lit(0)).alias("m"))
    new = global_row_number(j.where(F.col("rule_order").isNull()), [F.col("merchant")], "_n")
    new = new.crossJoin(F.broadcast(base)).select(
        "merchant", (F.col("m") + F.col("_n")).cast("bigint").alias("rule_order"), F.col("_new").alias("category"))
    return old.unionByName(new)


DUPLICATE_KEY = ["person", "txn_date", "amount", "description"]


def duplicate_candidates(ledger: DataFrame) -> DataFrame:
    """Rows of groups equal on (person, date, amount, description) holding at
    least two distinct ids, with the row to keep marked: the first
    categorised row by seq, else the first row."""
    rows = ledger.where(F.col("person").isNotNull() & F.col("txn_date").isNotNull()
                        & F.col("description").isNotNull() & F.col("amount").isNotNull()
                        & (F.col("amount") != 0))
    uncategorized = F.col("category").isNull() | (F.col("category") == UNCATEGORIZED)
    groups = rows.groupBy(*DUPLICATE_KEY).agg(
        F.count("*").alias("group_size"), F.countDistinct("txn_id").alias("_ids"),
        F.min_by("seq", F.struct(uncategorized, F.col("seq"))).alias("_keep")).where(F.col("_ids") >= 2)
    j = rows.join(groups, DUPLICATE_KEY)
    return j.select("seq", "txn_id", "person", "txn_date", "amount", "description",
                    (F.col("seq") == F.col("_keep")).alias("keep"), "group_size")


def duplicate_remove(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ledger without every row whose id was chosen for removal (for all
    persons, even a kept row sharing the id)."""
    ids = candidates.where(~F.col("keep")).select(F.trim("txn_id").alias("txn_id")).distinct()
    return ledger.join(ids, "txn_id", "left_anti")


def ledger_upsert(ledger: DataFrame) -> DataFrame:
    """One row per txn_id: the row with the greatest seq, whole."""
    cols = [c for c in ledger.columns if c != "txn_id"]
    latest = ledger.groupBy("txn_id").agg(F.max_by(F.struct(*cols), "seq").alias("_r"))
    return latest.select("txn_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def ledger_append_new(ledger: DataFrame) -> DataFrame:
    """One row per (txn_id, person), null person included: the row with the
    smallest seq (existing rows keep priority), with the group's size."""
    cols = [c for c in ledger.columns if c not in ("txn_id", "person")]
    first = ledger.groupBy("txn_id", "person").agg(
        F.min_by(F.struct(*cols), "seq").alias("_r"), F.count("*").alias("rows_in_group"))
    return first.select("txn_id", "person", *[F.col(f"_r.{c}").alias(c) for c in cols], "rows_in_group")
