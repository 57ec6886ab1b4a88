"""Bank feed jobs over landed feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import rules
from ledgerspark.plans import common
from ledgerspark.session import output_dir, setting
from ledgerspark.sources import feed
from ledgerspark.sources.sinks import write_ledger, write_once

LEDGER_OUT = ["txn_id", "txn_date", "description", "amount", "category", "person", "account"]


def cutover_setting(spark: SparkSession) -> str | None:
    """The configured feed cutover day, or None for no cutover."""
    value = setting(spark, "cutover")
    return None if value.lower() in ("", "none") else value


def feed_to_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger-shaped rows for every added or modified feed transaction."""
    out = feed.feed_to_ledger(common.table(spark, base_dir, "feed_pages"),
                              common.table(spark, base_dir, "feed_connections"))
    return out.select("page_id", "kind", "pos", "txn_id", "txn_date", "description", "amount", "person", "account",
                      "category")


def feed_sync_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Added, modified and removed counts per bank connection."""
    return feed.feed_sync_summary(common.table(spark, base_dir, "feed_pages"),
                                  common.table(spark, base_dir, "feed_connections"))


def feed_apply_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger after applying all feed pages (cutover, upsert, removals)."""
    out = feed.feed_apply_changes(common.ledger(spark, base_dir), common.table(spark, base_dir, "feed_pages"),
                                  common.table(spark, base_dir, "feed_connections"), cutover_setting(spark))
    return out.select(*LEDGER_OUT)


def feed_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bank sync: apply all feed pages, run the automatic sweep and the
    conditional rules, write the new ledger; return per-connection counts
    with how many of the connection's rows the new ledger holds."""
    pages = common.table(spark, base_dir, "feed_pages")
    conns = common.table(spark, base_dir, "feed_connections")
    # The sweep reads the synced ledger several times; write it once.
    applied = write_once(feed.feed_apply_changes(common.ledger(spark, base_dir), pages, conns, cutover_setting(spark)),
                         "ledger-synced")
    swept = rules.auto_categorize(applied, common.table(spark, base_dir, "merchant_rules"),
                                  common.table(spark, base_dir, "declared_accounts")).drop("changed")
    final = rules.smart_rules_apply(swept, common.table(spark, base_dir, "smart_rules"))
    written = write_ledger(final, output_dir(spark, "ledger_feed_sync"))
    fed_ids = feed.feed_to_ledger(pages, conns).select("txn_id", "item_id").distinct()
    kept = fed_ids.join(written.select("txn_id"), "txn_id", "left_semi").groupBy("item_id").agg(
        F.count("*").alias("rows_in_ledger"))
    return (feed.feed_sync_summary(pages, conns).join(kept, "item_id", "left")
            .withColumn("rows_in_ledger", F.coalesce("rows_in_ledger", F.lit(0)).cast("bigint")))
