"""Streaming jobs run to completion over the data available now.

Each job starts its stream with an ``availableNow`` trigger, waits for it
to drain the input, and returns the resulting ledger. Stream progress lives
under the folder in the setting ``ledgerspark.stream_dir``; a later run with
the same folder resumes where the last one stopped. Without the setting every
run starts afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import common
from ledgerspark.plans.feed import LEDGER_OUT, cutover_setting
from ledgerspark.session import output_dir, setting
from ledgerspark.sources.sinks import write_table
from ledgerspark.streaming import budgets
from ledgerspark.streaming import feed as feed_stream
from ledgerspark.streaming import statements as statement_stream


def _state_dir(spark: SparkSession, name: str) -> str:
    base = setting(spark, "stream_dir")
    return f"{base.rstrip('/')}/{name}" if base else output_dir(spark, name)


def statement_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import the statement files table as a stream (in received_at order
    for ties between files), then return the merged ledger."""
    state = _state_dir(spark, "statement_stream")
    q = statement_stream.start_statement_ingest(
        spark, base_dir, state, common.table(spark, base_dir, "feed_connections"),
        common.table(spark, base_dir, "merchant_rules"), setting(spark, "feed_mode").lower() == "true")
    q.awaitTermination()
    out = statement_stream.ingested_ledger(spark, common.table(spark, base_dir, "ledger"), state,
                                           common.table(spark, base_dir, "smart_rules"))
    return out.select("txn_id", "txn_date", "description", "amount", "category", "person", "account", "verified")


def feed_stream_sync_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the feed pages table as a stream, each connection resuming
    after its saved cursor, then return the synced ledger. The cursors that
    the connections have reached are written beside the stream's progress."""
    state = _state_dir(spark, "feed_stream")
    person = setting(spark, "feed_person") or None
    conns = common.table(spark, base_dir, "feed_connections")
    ledger = common.ledger(spark, base_dir)
    feed_stream.start_feed_sync(spark, base_dir, state).awaitTermination()
    log = feed_stream.page_log(spark, state)
    if log is not None:
        write_table(feed_stream.reached_cursors(log, conns), f"{state}/cursors/{uuid.uuid4().hex}")
    return feed_stream.synced_ledger(spark, ledger, state, conns, cutover_setting(spark), person).select(*LEDGER_OUT)


def budget_watch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the ledger table as a stream and return the transactions that
    took a person's monthly category spending to 85 and 100 percent of its
    budget."""
    state = _state_dir(spark, "budget_watch")
    budgets.start_budget_watch(spark, base_dir, state, common.taxonomy(spark, base_dir),
                               common.table(spark, base_dir, "caps")).awaitTermination()
    return budgets.reached_levels(spark, state)
