"""Savings alerts: one small table per alert kind, plus the ordered advice.

"This month" is each person's latest complete month (rank 1 of
``complete_months``). All alerts are aggregates per person or per
(person, month, category); thresholds are compared on exact decimal sums
by cross-multiplying instead of dividing where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import MONEY_SUM, flow_sum, money_sum
from ledgerspark.operators.recurring import FLOW_SUBSCRIPTION
from ledgerspark.operators.reports import budget_caps
from ledgerspark.session import broadcast_if_small

# Thresholds of the alerts.
CUSHION_MONTHS = 1.5          # cash below this many months of spending
SAVINGS_TARGET_PCT = 20       # savings rate target of income
WEEKS_PER_MONTH = 4.33
BUDGET_WARN_RATIO = 0.85
SPIKE_RATIO = 1.15
SPIKE_MIN_BASELINE = 40
SPIKE_HIGH_EXCESS = 100
SUBSCRIPTION_WARN = 75
SUBSCRIPTION_HIGH = 150
DINING_LIMIT = 250
UNCATEGORIZED_LIMIT = 100


def advice_rows(rows: DataFrame) -> DataFrame:
    """Enriched rows pre-summed per (person, month, flow, category, Zelle
    mention, sign).

    Alerts and health pillars only need sums of amounts and sums of absolute
    amounts; inside one group every amount has the same sign, so the
    absolute value of the group sum equals the sum of absolute values and
    the result can stand in for the rows. ``description`` keeps only the
    Zelle mention the routing alert looks for.
    """
    zelle = F.coalesce(F.lower(F.col("description")).contains("zelle"), F.lit(False))
    return (rows.groupBy("person", "month", "flow", "category", zelle.alias("_zelle"),
                         (F.col("amount") > 0).alias("_positive"))
            .agg(F.sum("amount").alias("amount"))
            .withColumn("description", F.when(F.col("_zelle"), F.lit("zelle")))
            .drop("_zelle", "_positive"))


def month_expense_net(rows: DataFrame, by: list[str]) -> DataFrame:
    """abs(signed sum) of Expense rows per ``by`` (refunds net off)."""
    return (rows.where(F.col("flow") == "Expense").groupBy(*by)
            .agg(F.abs(F.sum("amount")).cast(MONEY_SUM).alias("spent")))


def this_month_rows(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows in each person's rank-1 complete month."""
    cur = months.where(F.col("rank") == 1).select("person", "month")
    return rows.join(cur, ["person", "month"], "left_semi")


def estimated_cash(rows: DataFrame) -> DataFrame:
    """(person, cash): all income less expenses and savings, 1000 at least."""
    totals = rows.groupBy("person").agg(
        flow_sum(F.col("flow"), "Income", F.col("amount")).alias("income"),
        flow_sum(F.col("flow"), "Expense", F.col("amount")).alias("expenses"),
        flow_sum(F.col("flow"), "Savings", F.col("amount")).alias("savings"))
    cash = F.greatest(F.lit(1000), F.col("income") - F.col("expenses") - F.col("savings")).cast(MONEY_SUM)
    return totals.select("person", cash.alias("cash"))


def alert_cash_cushion(rows: DataFrame) -> DataFrame:
    """Estimated cash below 1.5 months of mean monthly net spending."""
    monthly = month_expense_net(rows, ["person", "month"]).groupBy("person").agg(
        F.sum("spent").alias("s"), F.count("*").alias("n"))
    return (estimated_cash(rows).join(monthly, "person")
            .where((F.col("s") > 0) & (F.col("cash") * F.col("n") * 2 < F.col("s") * 3))
            .select("person", "cash", (F.col("s").cast("double") / F.col("n")).alias("avg_expense"),
                    F.lit("high").alias("severity")))


def alert_savings_target(rows: DataFrame, months: DataFrame) -> DataFrame:
    """This month's savings rate against 20% with a weekly top-up."""
    cur = this_month_rows(rows, months)
    t = cur.groupBy("person", "month").agg(
        flow_sum(F.col("flow"), "Income", F.col("amount")).alias("income"),
        flow_sum(F.col("flow"), "Savings", F.col("amount")).alias("savings")).where(F.col("income") > 0)
    low = F.col("savings") * 100 >= F.col("income") * SAVINGS_TARGET_PCT
    inc, sav = F.col("income").cast("double"), F.col("savings").cast("double")
    return t.select(
        "person", "month", (sav / inc * 100).alias("rate"),
        F.when(low, "low").otherwise("medium").alias("severity"),
        F.when(~low, (F.lit(SAVINGS_TARGET_PCT / 100) * inc - sav) / WEEKS_PER_MONTH).alias("weekly_top_up"))


def alert_budget(rows: DataFrame, months: DataFrame, caps: DataFrame) -> DataFrame:
    """Budget categories at 85% or more of a positive cap this month."""
    spent = month_expense_net(this_month_rows(rows, months), ["person", "category"])
    j = spent.join(broadcast_if_small(budget_caps(caps, positive_only=True)), "category")
    return j.where(F.col("spent") * 100 >= F.col("cap") * int(BUDGET_WARN_RATIO * 100)).select(
        "person", "category", "spent", "cap",
        F.floor(F.col("spent").cast("decimal(38,10)") * 100 / F.col("cap")).cast("int").alias("percent"),
        F.when(F.col("spent") >= F.col("cap"), "high").otherwise("medium").alias("severity"))


def alert_savings_routing(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Half of this month's Zelle income suggested for savings."""
    z = this_month_rows(rows, months).where(
        (F.col("flow") == "Income") & F.coalesce(F.lower("description").contains("zelle"), F.lit(False)))
    t = z.groupBy("person").agg(money_sum(F.abs("amount")).alias("total"))
    return t.select("person", "total", F.bround(F.col("total") / 2, 2).cast(MONEY_SUM).alias("suggested"),
                    F.lit("medium").alias("severity"))


def alert_spending_spike(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Expense categories this month well above their recent mean."""
    ranked = months.where(F.col("rank") <= 4)
    per = (month_expense_net(rows.where(F.col("category").isNotNull())
                             .join(ranked.select("person", "month"), ["person", "month"], "left_semi"),
                             ["person", "month", "category"])
           .join(ranked, ["person", "month"]))
    agg = per.groupBy("person", "category").agg(
        F.max(F.when(F.col("rank") == 1, F.col("spent"))).alias("cur"),
        F.avg(F.when(F.col("rank") > 1, F.col("spent").cast("double"))).alias("baseline"))
    spent = F.col("cur").cast("double")
    fired = agg.where(F.col("cur").isNotNull() & (F.col("baseline") > SPIKE_MIN_BASELINE)
                      & (spent > F.col("baseline") * SPIKE_RATIO))
    excess = spent - F.col("baseline")
    return fired.select("person", "category", spent.alias("spent"), "baseline", excess.alias("excess"),
                        F.when(excess > SPIKE_HIGH_EXCESS, "high").otherwise("medium").alias("severity"))


def alert_subscriptions(items: DataFrame) -> DataFrame:
    """Active subscriptions costing more than 75 a month; the two costliest."""
    subs = items.where(F.col("is_active") & (F.col("flow_type") == FLOW_SUBSCRIPTION))
    w = Window.partitionBy("person").orderBy(F.col("monthly_burden").desc(), F.col("merchant").asc())
    top = (subs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
           .groupBy("person").agg(F.sort_array(F.collect_list(F.struct("_r", "merchant"))).alias("_top")))
    agg = subs.groupBy("person").agg(F.sum("monthly_burden").alias("burden"), F.count("*").alias("count"))
    return (agg.where(F.col("burden") > SUBSCRIPTION_WARN).join(top, "person")
            .select("person", "burden", "count", (F.col("burden") * 12).alias("yearly"),
                    F.transform("_top", lambda x: x["merchant"]).alias("top"),
                    F.when(F.col("burden") > SUBSCRIPTION_HIGH, "high").otherwise("medium").alias("severity")))


def alert_category_thresholds(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Heavy dining and a large uncategorised total this month."""
    cur = this_month_rows(rows, months)
    t = cur.groupBy("person").agg(
        money_sum(F.when((F.col("flow") == "Expense") & (F.col("category") == "Dining"), F.abs("amount")))
        .alias("dining"),
        money_sum(F.when(F.col("category") == "Uncategorized", F.abs("amount"))).alias("leak"))
    kinds = F.array(
        F.struct(F.lit("dining").alias("kind"), F.col("dining").alias("total"),
                 (F.col("dining") > DINING_LIMIT).alias("fired")),
        F.struct(F.lit("leak").alias("kind"), F.col("leak").alias("total"),
                 (F.col("leak") > UNCATEGORIZED_LIMIT).alias("fired")))
    return (t.select("person", F.explode(kinds).alias("k")).where("k.fired")
            .select("person", "k.kind", "k.total", F.lit("medium").alias("severity")))


def savings_advice(persons: DataFrame, cushion: DataFrame, target: DataFrame, budget: DataFrame,
                   routing: DataFrame, spike: DataFrame, subs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """All alerts per person in fixed order, numbered from 1; one low
    ``info`` row for a person with none."""
    def part(df: DataFrame, order: int, type_: Column, subject: Column) -> DataFrame:
        return df.select("person", F.lit(order).alias("_o"), subject.cast("string").alias("subject"),
                         type_.alias("type"), "severity")

    null = F.lit(None).cast("string")
    unioned = (part(cushion, 1, F.lit("cushion"), null)
               .unionByName(part(target, 2, F.lit("target_savings"), null))
               .unionByName(part(budget, 3, F.lit("budget_breach"), F.col("category")))
               .unionByName(part(routing, 4, F.lit("savings_routing"), null))
               .unionByName(part(spike, 5, F.lit("spike"), F.col("category")))
               .unionByName(part(subs, 6, F.lit("subscription"), null))
               .unionByName(part(thresholds, 7, F.col("kind"),
                                 null).withColumn("_o", F.when(F.col("type") == "dining", 7).otherwise(8))))
    fired = unioned.join(persons, "person", "left_semi")
    w = Window.partitionBy("person").orderBy("_o", F.col("subject").asc_nulls_first())
    numbered = fired.withColumn("position", F.row_number().over(w).cast("int")).drop("_o")
    info = persons.join(fired, "person", "left_anti").select(
        "person", F.lit(1).alias("position"), F.lit("info").alias("type"), F.lit("low").alias("severity"),
        null.alias("subject"))
    return numbered.select("person", "position", "type", "severity", "subject").unionByName(info)
