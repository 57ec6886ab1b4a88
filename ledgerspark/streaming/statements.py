"""Continuous statement import with Structured Streaming.

Statement files land as rows of a file-backed table. The stream reads the
table's files incrementally (the file source's checkpoint records which
files were consumed, so a restart never reads a file again). Each
micro-batch is parsed, guarded and labelled exactly like the batch upload
and appended to a row log in a fresh folder named by its ``batch_id``;
nothing is ever overwritten or deleted, and a replayed batch only adds a
second copy of the same rows, which the merge drops by (file_id, line). The ledger is the
stored ledger merged with the whole row log: per transaction id the newest
row wins, new rows ordered by (received_at, file_id, line), so the result
does not depend on how files were split into batches or when the stream
was stopped and restarted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators import rules
from ledgerspark.operators.merge import upsert_last_wins
from ledgerspark.sources import statements as st
from ledgerspark.sources.ledger import ledger_scan
from ledgerspark.sources.sinks import write_once
from ledgerspark.sources.tables import stream_table


def parse_batch(files: DataFrame, connections: DataFrame, merchant_rules: DataFrame,
                feed_mode: bool = False) -> DataFrame:
    """New ledger rows of one batch of statement files (guarded, labelled by
    exact merchant rules, card rows forced to outflows)."""
    from ledgerspark.plans.ingest import labelled_new_rows
    scanned = st.statement_scan(files)
    layouts = st.statement_layouts(scanned)
    rows = st.statement_rows(scanned, layouts)
    refused = st.ingest_guard(scanned, connections, feed_mode)
    allowed = rows.join(refused.select("file_id"), "file_id", "left_anti")
    return labelled_new_rows(allowed, merchant_rules)


def start_statement_ingest(spark: SparkSession, files_dir: str, state_dir: str, connections: DataFrame,
                           merchant_rules: DataFrame, feed_mode: bool = False,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           table_glob: str = "statement_files.parquet") -> StreamingQuery:
    """Start the import stream; parsed rows go to ``state_dir/rows``, the
    stream's progress to ``state_dir/checkpoint``."""
    rows_dir = f"{state_dir.rstrip('/')}/rows"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        new = parse_batch(batch, connections, merchant_rules, feed_mode)
        new.write.mode("errorifexists").parquet(f"{rows_dir}/batch_id={batch_id}_{uuid.uuid4().hex[:8]}")

    stream = stream_table(spark, files_dir, table_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_ledger(spark: SparkSession, ledger_raw: DataFrame, state_dir: str,
                    smart_rules: DataFrame) -> DataFrame:
    """The stored ledger merged with every row the stream has parsed, then
    the conditional rules."""
    old = ledger_scan(ledger_raw)
    rows_dir = f"{state_dir.rstrip('/')}/rows"
    try:
        new = spark.read.parquet(rows_dir).drop("batch_id").dropDuplicates(["file_id", "line"])
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        new = None
    if new is None:
        merged = upsert_last_wins(old, old.limit(0), [F.col("seq")], [F.col("seq")])
    else:
        merged = upsert_last_wins(old, new, [F.col("seq")],
                                  [F.unix_micros(F.col("received_at").cast("timestamp")), F.col("file_id"),
                                   F.col("line")])
    # The rules read the merged ledger twice; write it once.
    return rules.smart_rules_apply(write_once(merged, "ledger-merged"), smart_rules)
