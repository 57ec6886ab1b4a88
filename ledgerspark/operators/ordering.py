"""Global row numbering without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row to one task.
Here the rows are range-partitioned on the sort key, numbered inside each
partition, and shifted by the row counts of the partitions before them;
only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_dir, literal_table


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based consecutive ``name`` following ``order`` (which should
    be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    # The partition a row lands in must be the same for the counts and the
    # numbering, so the range-partitioned rows are checkpointed once.
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = sorted((r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    off = literal_table(spark, offsets or [(0, 0)], "_pid int, _offset long")
    return (local.join(F.broadcast(off), "_pid")
            .withColumn(name, F.col("_local") + F.col("_offset")).drop("_pid", "_local", "_offset"))
