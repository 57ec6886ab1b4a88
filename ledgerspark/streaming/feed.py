"""Continuous bank-feed sync with Structured Streaming.

The stream appends the feed pages that land to a page log; the stream's own
checkpoint makes sure that every page gets there exactly once, whatever
stops and restarts happen. Everything else is computed from the log when the
ledger is read: which pages follow each connection's saved cursor, and what
they change. So no state can fall behind the pages, and pages may arrive in
any order, repeatedly, or with gaps that a later batch fills.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.session import checkpoint_dir
from ledgerspark.sources.feed import distinct_pages, feed_apply_changes
from ledgerspark.sources.tables import stream_table


def chain_positions(pages: DataFrame) -> DataFrame:
    """Per distinct page (item_id, page_id): ``chain_end``, the last page its
    cursors lead to, and ``hops``, how many pages follow it until there.

    Pointer jumping: every round adds the successor's distance and jumps to
    the successor's successor, so a chain of n pages needs about log2(n)
    rounds. Cursors that lead back to an earlier page are an error.
    """
    checkpoint_dir(pages.sparkSession)
    p = distinct_pages(pages).select("item_id", "page_id", "cursor", "next_cursor")
    succ = p.select("item_id", F.col("cursor").alias("next_cursor"), F.col("page_id").alias("nxt"))
    # A page may repeat its own cursor when there was nothing new.
    state = (p.where("cursor <> next_cursor").join(succ, ["item_id", "next_cursor"], "left")
             .unionByName(p.where("cursor = next_cursor").withColumn("nxt", F.lit(None).cast("bigint")))
             .select("item_id", "page_id", "nxt", F.coalesce("nxt", "page_id").alias("chain_end"),
                     F.col("nxt").isNotNull().cast("long").alias("hops")).checkpoint())
    for _ in range(state.count().bit_length() + 1):
        if state.where("nxt IS NOT NULL").isEmpty():
            return state.select("item_id", "page_id", "chain_end", "hops")
        jump = state.select(F.col("page_id").alias("nxt"), F.col("nxt").alias("nxt2"),
                            F.col("chain_end").alias("end2"), F.col("hops").alias("h2"))
        state = (state.join(jump, "nxt", "left")
                 .select("item_id", "page_id", F.col("nxt2").alias("nxt"),
                         F.coalesce("end2", "chain_end").alias("chain_end"),
                         (F.col("hops") + F.coalesce("h2", F.lit(0))).alias("hops")).checkpoint())
    stuck = state.where("nxt IS NOT NULL").first()["item_id"]
    raise ValueError(f"the page cursors of connection {stuck} form a cycle")


def new_pages(pages: DataFrame, connections: DataFrame, person: str | None = None) -> DataFrame:
    """Pages each connection has not applied yet: all of them if its saved
    cursor is empty, else the page with that cursor and those after it."""
    conns = connections.select("item_id", "person", F.col("cursor").alias("saved"))
    if person:
        conns = conns.where(F.col("person") == person)
    p = distinct_pages(pages).join(conns.select("item_id", "saved"), "item_id")
    placed = p.join(chain_positions(p), ["item_id", "page_id"])
    start = (placed.where((F.col("cursor") == F.col("saved")) & (F.col("saved") != ""))
             .groupBy("item_id", "chain_end").agg(F.max("hops").alias("start_hops")))
    fresh = (F.col("saved") == "") | (F.col("hops") <= F.col("start_hops"))
    return (placed.join(start, ["item_id", "chain_end"], "left").where(fresh)
            .select(*pages.columns))


def reached_cursors(pages: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection (item_id, person, cursor): the cursor after the last of
    its new pages, else the saved one."""
    new = new_pages(pages, connections)
    last = (new.join(chain_positions(new).where("hops = 0"), ["item_id", "page_id"])
            .groupBy("item_id").agg(F.max_by("next_cursor", F.struct("fetched_at", "page_id")).alias("reached")))
    return (connections.select("item_id", "person", "cursor").join(last, "item_id", "left")
            .select("item_id", "person", F.coalesce("reached", "cursor").alias("cursor")))


def page_log(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The pages received so far; None before the first one."""
    try:
        log = spark.read.parquet(f"{state_dir.rstrip('/')}/pages")
        return None if log.isEmpty() else log
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def synced_ledger(spark: SparkSession, ledger: DataFrame, state_dir: str, connections: DataFrame,
                  cutover: str | _dt.date | None, person: str | None = None) -> DataFrame:
    """The ledger with every new page of the log applied."""
    log = page_log(spark, state_dir)
    if log is None:
        return ledger
    return feed_apply_changes(ledger, new_pages(log, connections, person), connections, cutover)


def start_feed_sync(spark: SparkSession, pages_dir: str, state_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    table_glob: str = "feed_pages.parquet") -> StreamingQuery:
    """Start the stream that appends landing pages to the log under
    ``state_dir``; started again on the same folder it resumes."""
    base = state_dir.rstrip("/")
    writer = (stream_table(spark, pages_dir, table_glob, max_files_per_trigger).writeStream.format("parquet")
              .option("path", f"{base}/pages").option("checkpointLocation", f"{base}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
