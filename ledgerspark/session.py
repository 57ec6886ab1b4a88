"""Spark session construction, job settings and shared output folders."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed partitions, so a
# profile holding a large share of the rows does not stall one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Default values of job parameters. Each can be overridden per session with
# the Spark setting ``ledgerspark.<name>`` (for example
# ``ledgerspark.as_of=2026-03-01``) or by passing the argument directly to
# the operator functions.
JOB_DEFAULTS = {
    # Reporting day; months before its month are "complete".
    "as_of": "2026-01-15",
    # How many days ahead the cash forecast looks.
    "forecast_days": "90",
    # Month range and profile of the scoped ledger view.
    "start_month": "2024-01",
    "end_month": "2024-06",
    "person": "joint",
    # First and last month of the reports (yyyy-MM; empty: no bound), and
    # whether they show "each" profile or "all" of them as one.
    "report_start": "",
    "report_end": "",
    "profiles": "each",
    # Text of the categorised-rows search and of the keyword search.
    "search": "market",
    "keyword": "venmo",
    "limit": "80",
    # Day of the dashboards of preset periods (their chosen month range is
    # start_month to end_month).
    "period_as_of": "2025-12-15",
    # First day whose labels test the classifier; earlier ones train it.
    "test_from": "2025-01-01",
    # Folder of a nightly run; a run started again on the same folder goes on
    # after its last finished stage (empty: a new folder).
    "run_dir": "",
    # Feed rows dated before this day are ignored ("none" applies all).
    "cutover": "2024-01-01",
    # Only this profile's bank connections are synced by the feed stream
    # (empty: all profiles).
    "feed_person": "",
    # Folder where the streaming jobs keep their progress between runs.
    "stream_dir": "",
    # When true every statement upload is refused (feed-only mode).
    "feed_mode": "false",
    # Taxonomy edit applied by the migration job: rename old -> new.
    "rename_from": "Dining",
    "rename_to": "Eating Out",
    # Extra categories dropped by the migration job (comma-separated).
    "drop_categories": "",
}


def setting(spark: SparkSession, name: str) -> str:
    """Job parameter ``name`` from the session, else its packaged default."""
    return spark.conf.get(f"ledgerspark.{name}", JOB_DEFAULTS[name])


def build_session(master: str | None = None, app_name: str = "ledgerspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder all
    executors share. In local mode, when nothing is set, a fresh folder is
    made for this session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="ledgerspark-ckpt-")
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's written results.

    Under ``ledgerspark.output_dir`` when set, else under the shared
    checkpoint folder; each call gets a fresh sub-folder so reruns never
    overwrite earlier results.
    """
    base = spark.conf.get("ledgerspark.output_dir", None) or (
        checkpoint_dir(spark) + "/ledgerspark-output")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def is_small(df, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap for large
    inputs. Used before broadcasting a side of a non-equi join.
    """
    return df.limit(max_rows + 1).count() <= max_rows


# Lookup tables (caps, taxonomy changes) up to this many rows are
# broadcast; larger ones are left to the optimizer's own size-based choice.
LOOKUP_BROADCAST_ROWS = 100_000


def broadcast_if_small(df, max_rows: int = LOOKUP_BROADCAST_ROWS):
    """``df`` marked for broadcast when a bounded count proves it small,
    else unchanged (Spark then picks a shuffle join by its statistics)."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if is_small(df, max_rows) else df


# Sorting or grouping this many short rows takes a task well under 200 MB.
TASK_ROWS = 500_000


def dealt_by(df, rows: int, *keys: str):
    """``df``, which has about so many ``rows``, dealt out by ``keys`` over
    enough tasks that each gets about ``TASK_ROWS`` of them, so the memory of
    a task does not grow with the data. Where the usual number of tasks does,
    Spark is left to deal the rows out."""
    spark = df.sparkSession
    tasks, usual = math.ceil(rows / TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df if tasks <= min(usual, spark.sparkContext.defaultParallelism) else df.repartition(max(tasks, usual), *keys)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str):
    """A small constant table as a local relation, so the optimizer knows
    its exact (tiny) size and can plan broadcast joins against it."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    if not rows:
        return spark.createDataFrame([], st)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


__all__ = [
    "JOB_DEFAULTS", "RECOMMENDED_CONF", "build_session", "checkpoint_dir",
    "dealt_by", "is_small", "broadcast_if_small", "literal_table", "output_dir", "setting",
]
