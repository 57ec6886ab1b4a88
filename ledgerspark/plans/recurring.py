"""Recurring-payment jobs over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import recurring as rec
from ledgerspark.operators.alerts import advice_rows, estimated_cash
from ledgerspark.operators.taxonomy import enrich
from ledgerspark.plans import common
from ledgerspark.session import output_dir, setting
from ledgerspark.sources.sinks import write_once


def _stages(spark: SparkSession, base_dir: str):
    ledger = common.ledger(spark, base_dir)
    tax = common.taxonomy(spark, base_dir)
    # Merchant keys are costly and every later stage reads these rows, so they are written once.
    rows = write_once(rec.series_rows(ledger).select(
        *rec.SERIES_KEY, "seq", "txn_id", "txn_date", "amount", "category", "description", "account"), "series-rows")
    daily = write_once(rec.daily_series(rows), "recurring-days")
    series = rec.recurring_series(daily)
    flows = rec.recurring_flow_types(series, tax)
    subs = rec.subscription_filter(daily, flows)
    cad = rec.recurring_cadence(flows, subs)
    return ledger, tax, rows, series, flows, subs, cad, daily


def recurring_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate series with counts, mean amount and mean gap."""
    series = _stages(spark, base_dir)[3]
    return series.select("merchant", "person", "is_outflow", "rows", "mean_amount", "first_date",
                         "last_date", "mean_gap")


def recurring_flow_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow type of every candidate recurring series."""
    return _stages(spark, base_dir)[4].select("merchant", "person", "is_outflow", "flow_type")


def subscription_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal amount and subscription decision of subscription-expense series."""
    return _stages(spark, base_dir)[5].select("merchant", "person", "mode_amount", "mode_count",
                                              "is_subscription")


def recurring_cadence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency, representative amount and monthly burden of kept series."""
    return _stages(spark, base_dir)[6].select("merchant", "person", "is_outflow", "frequency", "amount",
                                              "monthly_burden")


def recurring_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active flag, next due date and interval of every recurring item."""
    ledger, *_, cad, _ = _stages(spark, base_dir)
    st = rec.recurring_status(cad.crossJoin(rec.latest_date(ledger)), F.col("latest"))
    return st.select("merchant", "person", "is_outflow", "is_active", "next_due", "interval_days")


def recurring_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges, usual billing day and latest account of every recurring item."""
    _, _, rows, _, _, _, cad, daily = _stages(spark, base_dir)
    items = write_once(cad.select(*rec.SERIES_KEY, "card"), "recurring-items")
    return rec.recurring_history(rows, daily, items)


def recurring_charges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charges of every recurring item as flat rows, newest first."""
    _, _, rows, _, _, _, cad, _ = _stages(spark, base_dir)
    return rec.recurring_charges(rows, cad)


def recurring_items(spark: SparkSession, base_dir: str, with_history: bool = True) -> DataFrame:
    """All recurring items, detected over the whole ledger (not yet written)."""
    return rec.detect_recurring(common.ledger(spark, base_dir), common.taxonomy(spark, base_dir),
                                setting(spark, "as_of"), with_history)


def recurring_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detect all recurring items, write the items table and return it as
    read back from storage."""
    path = output_dir(spark, "recurring_items")
    recurring_items(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def recurring_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active recurring burden per person by flow, with monthly in and out."""
    return rec.recurring_totals(recurring_items(spark, base_dir, with_history=False))


def cash_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring payments and income due in the coming months, with every
    person's estimated cash after each due date."""
    ledger, tax = common.ledger(spark, base_dir), common.taxonomy(spark, base_dir)
    days = write_once(rec.daily_series(rec.dated_rows(ledger)), "recurring-days")
    due = rec.due_payments(rec.tracked_items(days, tax), setting(spark, "as_of"),
                           int(setting(spark, "forecast_days")))
    return rec.cash_forecast(write_once(due, "due-payments"), estimated_cash(advice_rows(enrich(ledger, tax))))
