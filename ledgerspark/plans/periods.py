"""Dashboards of preset periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_of
from ledgerspark.functions.text import merchant_key
from ledgerspark.operators.periods import period_dashboards, preset_periods
from ledgerspark.operators.taxonomy import with_flow
from ledgerspark.plans import common
from ledgerspark.session import output_dir, setting
from ledgerspark.sources.sinks import write_table


def period_dashboards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the dashboard totals of every person, and of all
    together, for each preset period and the chosen month range."""
    dated = common.table(spark, base_dir, "ledger").where("txn_date is not null")
    rows = with_flow(dated, common.taxonomy(spark, base_dir)).withColumns(
        {"month": month_of(F.col("txn_date")), "merchant": merchant_key(F.col("description"))})
    periods = preset_periods(setting(spark, "period_as_of"), setting(spark, "start_month"), setting(spark, "end_month"))
    return write_table(period_dashboards(rows, periods), output_dir(spark, "period_dashboards"))
