"""Ledger search: categorised listing, keyword search and keyword summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.taxonomy import UNCATEGORIZED


def _newest_first() -> list[Column]:
    return [F.col("txn_date").desc_nulls_last(), F.col("seq").desc()]


def _literal_in(text: Column, needle: str) -> Column:
    # instr is a literal test: regex characters in the needle mean nothing.
    return F.coalesce(F.instr(F.lower(text), F.lit(needle.lower())) > 0, F.lit(False))


def categorized_search(ledger: DataFrame, search: str = "", limit: int = 150) -> DataFrame:
    """Per person, the newest ``limit`` categorised rows whose description or
    category contains ``search`` (literal, any case; empty matches all)."""
    cond = (F.col("person").isNotNull() & F.col("category").isNotNull()
            & (F.col("category") != UNCATEGORIZED))
    if search:
        cond = cond & (_literal_in(F.col("description"), search) | _literal_in(F.col("category"), search))
    w = Window.partitionBy("person").orderBy(*_newest_first())
    ranked = ledger.where(cond).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "person", "rank", "seq", "txn_id", "category",
        F.when(F.col("amount") > 0, "Income").otherwise("Expense").alias("type"))


def keyword_matches(ledger: DataFrame, keyword: str) -> DataFrame:
    """Rows of known persons whose description holds the trimmed keyword
    literally, ignoring case; a blank keyword finds nothing."""
    kw = (keyword or "").strip()
    if not kw:
        return ledger.where(F.lit(False))
    return ledger.where(F.col("person").isNotNull() & _literal_in(F.col("description"), kw))


def keyword_search(ledger: DataFrame, keyword: str, limit: int = 80) -> DataFrame:
    """Per person, the newest ``limit`` rows matching ``keyword``."""
    w = Window.partitionBy("person").orderBy(*_newest_first())
    ranked = keyword_matches(ledger, keyword).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "person", "rank", "seq", "txn_id", "amount", "category")


def keyword_summary(ledger: DataFrame, keyword: str) -> DataFrame:
    """Per person, all keyword matches split by sign (total row) and by
    category (null category reads as ``None``); persons without a match get
    a total row of zeros."""
    matches = keyword_matches(ledger, keyword).select(
        "person", F.coalesce(F.col("category"), F.lit("None")).alias("category"), "amount")
    rolled = (matches.rollup("person", "category")
              .agg(F.count("*").alias("total"), F.count_if(F.col("amount") > 0).alias("positive"),
                   F.count_if(F.col("amount") < 0).alias("negative"),
                   F.grouping("person").alias("_gp"), F.grouping("category").alias("_gc"))
              .where(F.col("_gp") == 0))
    per_cat = rolled.where(F.col("_gc") == 0).select(
        "person", F.lit(False).alias("is_total"), "category", "total",
        F.lit(None).cast("bigint").alias("positive"), F.lit(None).cast("bigint").alias("negative"))
    persons = ledger.where(F.col("person").isNotNull()).select("person").distinct()
    totals = persons.join(rolled.where(F.col("_gc") == 1), "person", "left").select(
        "person", F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("category"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "positive", "negative")])
    return totals.unionByName(per_cat)
