"""Budget watch: the transaction that took a month's spending to a level.

The ledger is read as a stream of files. For every micro-batch the expense
rows of budgeted categories are added to the sums of the batches before it,
and the rows that took a sum to 85 or 100 percent of its budget are written.
What is kept between batches is one sum per person, month and category that
the batch touched, in a new folder per batch; a replayed batch writes the
same rows again, which reading drops.

Within a batch the running sums are taken in two steps, over blocks of
import positions and then inside each block, so no task sorts more than one
block of rows even if one category holds most of the ledger.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.numeric import MONEY_SUM, money_sum
from ledgerspark.operators.reports import budget_caps
from ledgerspark.operators.taxonomy import enrich
from ledgerspark.sources.tables import stream_table

# Percentages of a budget that are reported when spending reaches them.
LEVELS = (85, 100)
# Import positions that one task sorts at a time.
BLOCK_ROWS = 1_000_000

BUDGET = ["person", "month", "category"]
SUMS = "person string, month string, category string, spent decimal(28,2), last_seq bigint, batch bigint, copy string"
REACHED = ("person string, month string, category string, level int, seq bigint, txn_date date, "
           "spent decimal(28,2), batch bigint, copy string")


def _written(spark: SparkSession, folder: str, schema: str, key: list[str]) -> DataFrame:
    """What the batches have written to ``folder``, each row once."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.dropDuplicates(["batch", *key])


def budget_rows(ledger: DataFrame, taxonomy: DataFrame, caps: DataFrame) -> DataFrame:
    """Dated expense rows of known persons whose category has a budget, with
    ``spent`` (refunds are negative; a missing amount is 0) and ``cap``."""
    budgets = budget_caps(caps, positive_only=True).groupBy("category").agg(F.min("cap").alias("cap"))
    return (enrich(ledger, taxonomy).where(F.col("flow") == "Expense").join(budgets, "category")
            .select(*BUDGET, "seq", "txn_date", (-F.coalesce("amount", F.lit(0))).cast(MONEY_SUM).alias("spent"), "cap"))


def levels_reached(rows: DataFrame, before: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """First row, by seq, after which each budget's spending stands at or
    above each level. ``before`` has the sums spent earlier (person, month,
    category, spent)."""
    rows = rows.withColumn("block", F.floor(F.col("seq") / block_rows))
    blocks = rows.groupBy(*BUDGET, "block").agg(F.sum("spent").alias("block_spent"))
    earlier = Window.partitionBy(*BUDGET).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = (blocks.join(before.select(*BUDGET, F.col("spent").alias("carried")), BUDGET, "left")
             .select(*BUDGET, "block", (F.coalesce("carried", F.lit(0))
                                        + F.coalesce(F.sum("block_spent").over(earlier), F.lit(0))).alias("start")))
    inside = Window.partitionBy(*BUDGET, "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("in_block", F.sum("spent").over(inside)).join(start, [*BUDGET, "block"]).withColumn(
        "spent", (F.col("start") + F.col("in_block")).cast(MONEY_SUM))
    levels = F.filter(F.array(*[F.lit(n) for n in LEVELS]), lambda n: F.col("spent") * 100 >= F.col("cap") * n)
    return (running.select(*BUDGET, "seq", "txn_date", "spent", F.explode(levels).alias("level"))
            .groupBy(*BUDGET, "level").agg(F.min(F.struct("seq", "txn_date", "spent")).alias("first"))
            .select(*BUDGET, "level", "first.*"))


def start_budget_watch(spark: SparkSession, ledger_dir: str, state_dir: str, taxonomy: DataFrame, caps: DataFrame,
                       max_files_per_trigger: int | None = None, table_glob: str = "ledger.parquet") -> StreamingQuery:
    """Start the watch over the ledger files available now.

    Files must arrive in import order. A batch with positions at or before
    those of an earlier batch would change levels already reported, so it
    stops the stream with an error. Without ``max_files_per_trigger`` all
    new files form one batch, in which their order does not matter.
    """
    state = state_dir.rstrip("/")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        copy = f"batch={batch_id}/copy={uuid.uuid4().hex[:8]}"
        rows = budget_rows(batch, taxonomy, caps)
        sums = _written(session, f"{state}/sums", SUMS, BUDGET).where(F.col("batch") < batch_id)
        seen = sums.agg(F.max("last_seq")).first()[0]
        if seen is not None and not rows.where(F.col("seq") <= seen).isEmpty():
            raise ValueError(f"ledger rows at or before position {seen} arrived after it")
        before = sums.groupBy(*BUDGET).agg(money_sum(F.col("spent")).alias("spent"))
        known = reached_levels(session, state, before_batch=batch_id)
        new = levels_reached(rows, before).join(known, [*BUDGET, "level"], "left_anti")
        new.write.parquet(f"{state}/reached/{copy}")
        rows.groupBy(*BUDGET).agg(money_sum(F.col("spent")).alias("spent"), F.max("seq").alias("last_seq")).write.parquet(
            f"{state}/sums/{copy}")

    stream = stream_table(spark, ledger_dir, table_glob, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True).start())


def reached_levels(spark: SparkSession, state_dir: str, before_batch: int | None = None) -> DataFrame:
    """Every level reached so far, or before a batch, with the row that
    reached it."""
    rows = _written(spark, f"{state_dir.rstrip('/')}/reached", REACHED, [*BUDGET, "level"])
    if before_batch is not None:
        rows = rows.where(F.col("batch") < before_batch)
    return rows.select(*BUDGET, "level", "seq", "txn_date", "spent")
