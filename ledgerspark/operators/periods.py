"""Dashboard totals of overlapping periods, per person and for all together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.sources.sinks import write_once

ALL_USERS = "All Users"
FLOWS = ["Income", "Expense", "Savings", "Transfer"]
TOP_MERCHANTS = 5


def preset_periods(as_of: str | _dt.date, start_month: str, end_month: str) -> dict[str, tuple[str, str]]:
    """First and last month (yyyy-MM) of every preset period and of the
    chosen range; empty texts for no bound."""
    day = as_date(as_of)

    def month(back: int) -> str:
        year, index = divmod(day.year * 12 + day.month - 1 - back, 12)
        return f"{year:04}-{index + 1:02}"

    return {"all_time": ("", ""), "last_month": (month(1), month(1)), "last_3_months": (month(2), month(0)),
            "last_6_months": (month(5), month(0)), "ytd": (f"{day.year:04}-01", month(0)), "custom": (start_month, end_month)}


def monthly_sections(rows: DataFrame) -> DataFrame:
    """(person, month, section, flow, name, total): what each month adds to
    the sections of a dashboard, read from the rows once.

    ``rows`` are dated ledger rows with month, flow and merchant. Every month
    of a person has all four flows, 0 where there is nothing."""
    size, flow = F.abs("amount"), F.col("flow")

    def entry(section: str, name, of_flow=flow, total=size):
        return F.struct(F.lit(section).alias("section"), of_flow.alias("flow"), name.alias("name"),
                        total.cast("decimal(28,2)").alias("total"))

    spent = flow == "Expense"
    entries = F.array(
        *[entry("flow", F.lit(f), F.lit(f), F.when(flow == f, size).otherwise(0)) for f in FLOWS],
        entry("month", F.when(flow != "Transfer", F.col("month"))), entry("category", F.when(flow != "Transfer", F.col("category"))),
        entry("account", F.when(spent, F.col("account"))), entry("merchant", F.when(spent | (flow == "Income"), F.col("merchant"))))
    return (rows.select("person", "month", F.inline(entries)).where("name is not null")
            .groupBy("person", "month", "section", "flow", "name").agg(F.sum("total").alias("total")))


def period_dashboards(rows: DataFrame, periods: dict[str, tuple[str, str]]) -> DataFrame:
    """(person, period, section, flow, name, total) for every person and for
    All Users, with the five largest merchants of each flow."""
    month, person = F.col("month"), F.col("person")
    inside = [F.when(((F.lit(first) == "") | (month >= first)) & ((F.lit(last) == "") | (month <= last)), name)
              for name, (first, last) in periods.items()]
    readers = F.array(F.lit(ALL_USERS), F.when(person != ALL_USERS, person))
    totals = write_once(
        monthly_sections(rows)
        .select(F.explode(F.array_compact(readers)).alias("person"), "month", "section", "flow", "name", "total")
        .select("person", F.explode(F.array_compact(F.array(*inside))).alias("period"), "section", "flow", "name", "total")
        .groupBy("person", "period", "section", "flow", "name").agg(F.sum("total").cast("decimal(28,2)").alias("total")),
        "period-totals")
    largest = Window.partitionBy("person", "period", "flow").orderBy(F.col("total").desc(), "name")
    top = (totals.where("section = 'merchant'").withColumn("rank", F.row_number().over(largest))
           .where(F.col("rank") <= TOP_MERCHANTS).drop("rank"))
    return totals.where("section <> 'merchant'").unionByName(top)
