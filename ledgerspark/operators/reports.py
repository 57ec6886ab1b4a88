"""Cash-flow reports: totals, monthly flows, breakdowns, top-k, budgets, trends.

Every report takes the enriched ledger (``taxonomy.enrich``: dated rows of
known persons with ``month`` and ``flow``) and works for all persons in one
pass; filter the input to report on a single profile. Aggregations run with
map-side partial aggregation before the shuffle on their grouping keys, and
top-k windows use Spark's per-group limit, so a profile with a large share
of the rows is reduced locally before anything is exchanged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.session import broadcast_if_small, literal_table
from ledgerspark.functions.numeric import (
    MONEY, MONEY_SUM, flow_sum, half_up_pct, money_sum, ratio_pct)

FLOWS_REPORTED = ["Income", "Expense", "Savings"]


def _abs_amount() -> Column:
    return F.abs(F.col("amount"))


def monthly_cashflow(rows: DataFrame) -> DataFrame:
    """Per (person, month): income, expense and savings totals (0 when none)."""
    return rows.groupBy("person", "month").agg(
        flow_sum(F.col("flow"), "Income", F.col("amount")).alias("income"),
        flow_sum(F.col("flow"), "Expense", F.col("amount")).alias("expenses"),
        flow_sum(F.col("flow"), "Savings", F.col("amount")).alias("savings"),
    )


def cashflow_kpis(rows: DataFrame) -> DataFrame:
    """Per person: income, expense, savings and transfer totals, net and
    savings rate over all dated rows."""
    sums = rows.groupBy("person").agg(
        flow_sum(F.col("flow"), "Income", F.col("amount")).alias("income"),
        flow_sum(F.col("flow"), "Expense", F.col("amount")).alias("expenses"),
        flow_sum(F.col("flow"), "Savings", F.col("amount")).alias("savings"),
        flow_sum(F.col("flow"), "Transfer", F.col("amount")).alias("transfers"),
    )
    return sums.select(
        "person", "income", "expenses", "savings", "transfers",
        (F.col("income") - F.col("expenses")).cast(MONEY_SUM).alias("net"),
        F.coalesce(ratio_pct(F.col("savings"), F.col("income"), 1), F.lit(0.0)).alias("savings_rate"),
    )


def category_breakdown(rows: DataFrame) -> DataFrame:
    """Per (person, flow, category): total and share of the flow's total."""
    totals = (rows.where(F.col("category").isNotNull() & F.col("flow").isin(FLOWS_REPORTED))
              .groupBy("person", "flow", "category").agg(money_sum(_abs_amount()).alias("total")))
    flow_total = F.sum("total").over(Window.partitionBy("person", "flow"))
    return totals.select(
        "person", "flow", "category", "total",
        F.coalesce(ratio_pct(F.col("total"), flow_total, 1), F.lit(0.0)).alias("share"))


def account_breakdown(rows: DataFrame) -> DataFrame:
    """Per (person, account): expense total and whole-percent share (max 100)."""
    totals = (rows.where((F.col("flow") == "Expense") & F.col("account").isNotNull())
              .groupBy("person", "account").agg(money_sum(_abs_amount()).alias("total")))
    person_total = F.sum("total").over(Window.partitionBy("person"))
    pct = F.least(F.coalesce(half_up_pct(F.col("total"), person_total), F.lit(0)), F.lit(100))
    return totals.select("person", "account", "total", pct.cast("int").alias("percent"))


def _ranked_top(totals: DataFrame, part: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("total").desc(), F.col("merchant").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_merchants(rows: DataFrame, k: int = 5) -> DataFrame:
    """Per person: the top ``k`` merchants by spending and income sources by
    income, with each one's whole percent of the leader."""
    kind = F.when(F.col("flow") == "Expense", "expense").when(F.col("flow") == "Income", "income")
    totals = (rows.where(F.col("flow").isin("Expense", "Income")).withColumn("kind", kind)
              .groupBy("person", "kind", "merchant").agg(money_sum(_abs_amount()).alias("total")))
    top = _ranked_top(totals, ["person", "kind"], k)
    leader = F.max("total").over(Window.partitionBy("person", "kind"))
    pct = (F.when((F.col("rank") == 1) & (leader > 0), F.lit(100))
           .otherwise(F.coalesce(half_up_pct(F.col("total"), leader), F.lit(0))))
    return top.select("person", "kind", "rank", "merchant", "total", pct.cast("int").alias("percent"))


def top_merchants_by_category(rows: DataFrame, k: int = 5) -> DataFrame:
    """Per (person, flow, category): the top ``k`` merchants by total."""
    totals = (rows.where(F.col("category").isNotNull() & F.col("flow").isin(FLOWS_REPORTED))
              .groupBy("person", "flow", "category", "merchant")
              .agg(money_sum(_abs_amount()).alias("total")))
    top = _ranked_top(totals, ["person", "flow", "category"], k)
    return top.select("person", "flow", "category", "rank", "merchant", "total")


def budget_caps(caps: DataFrame, positive_only: bool = False) -> DataFrame:
    """Budget caps as (category, cap); null caps read as 0."""
    out = caps.where(F.col("kind") == "budget").select(
        "category", F.coalesce(F.col("cap"), F.lit(0)).cast(MONEY).alias("cap"))
    return out.where(F.col("cap") > 0) if positive_only else out


def budget_tracking(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Per person: actual spending against budget caps in the latest month
    with expenses (even if partial).

    Budgets are a small user-maintained list; every person with expenses
    gets one row per budgeted category, plus one per category spent in.
    """
    expense = rows.where(F.col("flow") == "Expense")
    latest = expense.groupBy("person").agg(F.max("month").alias("month"))
    spent = (expense.where(F.col("category").isNotNull())
             .join(latest, ["person", "month"], "left_semi")
             .groupBy("person", "category").agg(money_sum(_abs_amount()).alias("actual")))
    budgets = budget_caps(caps)
    planned = latest.select("person").crossJoin(broadcast_if_small(budgets))
    both = planned.join(spent, ["person", "category"], "full_outer").join(latest, "person")
    actual = F.coalesce(F.col("actual"), F.lit(0)).cast(MONEY_SUM)
    cap = F.coalesce(F.col("cap"), F.lit(0)).cast(MONEY)
    return both.select(
        "person", "category", "month",
        actual.alias("actual"), cap.alias("cap"),
        F.when(cap > 0, ratio_pct(actual, cap, 1)).otherwise(F.lit(0.0)).alias("percent"),
        F.greatest(cap - actual, F.lit(0)).cast(MONEY_SUM).alias("remaining"),
        ((cap > 0) & (actual >= cap)).alias("breached"),
    )


def net_worth_trajectory(monthly: DataFrame) -> DataFrame:
    """Running sum of monthly income minus expenses, per person."""
    net = (F.col("income") - F.col("expenses")).cast(MONEY_SUM)
    w = Window.partitionBy("person").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    with_net = monthly.select("person", "month", net.alias("net"))
    return with_net.withColumn("running", F.sum("net").over(w).cast(MONEY_SUM))


def _flow_by_rank(rows: DataFrame, months: DataFrame, max_rank: int) -> DataFrame:
    """Per (person, month, rank) of ranked months: sums of each flow."""
    ranked = months.where(F.col("rank") <= max_rank)
    sums = (rows.join(ranked.select("person", "month"), ["person", "month"], "left_semi")
            .groupBy("person", "month").agg(
                flow_sum(F.col("flow"), "Income", F.col("amount")).alias("income"),
                flow_sum(F.col("flow"), "Expense", F.col("amount")).alias("expenses"),
                flow_sum(F.col("flow"), "Savings", F.col("amount")).alias("savings")))
    out = ranked.join(sums, ["person", "month"], "left")
    for c in ["income", "expenses", "savings"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM))
    return out


def _at_rank(col: str, r: int) -> Column:
    return F.max(F.when(F.col("rank") == r, F.col(col)))


def month_over_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Last two complete months compared on spending, income, net and savings
    rate, with spending and income also against the mean of up to three
    earlier months."""
    per = _flow_by_rank(rows, months, 5)
    base = F.col("rank").between(3, 5)
    p = per.groupBy("person").agg(
        F.max("rank").alias("n_months"),
        F.max(F.when(F.col("rank") == 1, F.col("month"))).alias("cur_month"),
        _at_rank("expenses", 1).alias("cur_exp"), _at_rank("expenses", 2).alias("prev_exp"),
        _at_rank("income", 1).alias("cur_inc"), _at_rank("income", 2).alias("prev_inc"),
        _at_rank("savings", 1).alias("cur_sav"), _at_rank("savings", 2).alias("prev_sav"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.sum(F.when(base, F.col("expenses"))).alias("base_exp"),
        F.sum(F.when(base, F.col("income"))).alias("base_inc"),
    ).where(F.col("n_months") >= 2)

    def change(c: Column, pr: Column) -> Column:
        return ratio_pct(c - pr, pr, 1)

    def vs_avg(c: Column, total: Column) -> Column:
        # (cur - mean) / mean with mean = total / n, kept exact.
        return F.when(F.col("n_base") > 0, ratio_pct(c * F.col("n_base") - total, total, 1))

    def tone(c: Column, pr: Column, higher_is_good: bool) -> Column:
        good, bad = (c > pr, c < pr) if higher_is_good else (c < pr, c > pr)
        return F.when(good, "good").when(bad, "bad").otherwise("neutral")

    def rate(sav: Column, inc: Column) -> Column:
        return F.when(inc > 0, ratio_pct(sav, inc, 1)).otherwise(F.lit(0.0))

    cur_net = F.col("cur_inc") - F.col("cur_exp")
    prev_net = F.col("prev_inc") - F.col("prev_exp")
    cur_sr, prev_sr = rate(F.col("cur_sav"), F.col("cur_inc")), rate(F.col("prev_sav"), F.col("prev_inc"))

    def metric(name, cur, prev, chg, avg, tn):
        return F.struct(F.lit(name).alias("metric"), cur.cast("double").alias("current"),
                        prev.cast("double").alias("previous"), chg.cast("double").alias("change"),
                        avg.cast("double").alias("vs_avg"), tn.alias("tone"))

    null = F.lit(None).cast("double")
    metrics = F.array(
        metric("expenses", F.col("cur_exp"), F.col("prev_exp"), change(F.col("cur_exp"), F.col("prev_exp")),
               vs_avg(F.col("cur_exp"), F.col("base_exp")), tone(F.col("cur_exp"), F.col("prev_exp"), False)),
        metric("income", F.col("cur_inc"), F.col("prev_inc"), change(F.col("cur_inc"), F.col("prev_inc")),
               vs_avg(F.col("cur_inc"), F.col("base_inc")), tone(F.col("cur_inc"), F.col("prev_inc"), True)),
        metric("net", cur_net, prev_net, change(cur_net, prev_net), null, tone(cur_net, prev_net, True)),
        metric("savings_rate", cur_sr, prev_sr, F.bround(cur_sr - prev_sr, 1), null, tone(cur_sr, prev_sr, True)),
    )
    return (p.select("person", "cur_month", F.explode(metrics).alias("m"))
            .select("person", "m.metric", "cur_month", "m.current", "m.previous", "m.change",
                    "m.vs_avg", "m.tone"))


def month_over_month_all(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Every complete month compared with the person's month before it on
    spending, income, net and savings rate; spending and income also with the
    mean of up to three months before."""
    older = Window.partitionBy("person").orderBy("rank")
    before = older.rowsBetween(1, 3)
    per = (months.select("person", "month", "rank")
           .join(rows.groupBy("person", "month").agg(*[flow_sum(F.col("flow"), flow, F.col("amount")).alias(name)
                                                       for flow, name in (("Expense", "expenses"), ("Income", "income"),
                                                                          ("Savings", "savings"))]),
                 ["person", "month"], "left").na.fill(0, ["expenses", "income", "savings"])
           .withColumn("net", F.col("income") - F.col("expenses"))
           .withColumn("savings_rate", F.coalesce(ratio_pct(F.col("savings"), F.col("income"), 1), F.lit(0.0))))

    def metric(name: str, lower_is_better: bool = False, average: bool = False) -> Column:
        now, then = F.col(name), F.lead(name).over(older)
        change = F.bround(now - then, 1) if name == "savings_rate" else ratio_pct(now - then, then, 1)
        # (now - mean) / mean with mean = total / n, kept exact.
        total, n = F.sum(name).over(before), F.count(name).over(before)
        better = now < then if lower_is_better else now > then
        return F.struct(F.lit(name).alias("metric"), now.cast("double").alias("current"),
                        then.cast("double").alias("previous"), change.cast("double").alias("change"),
                        (ratio_pct(now * n - total, total, 1) if average else F.lit(None).cast("double")).alias("vs_avg"),
                        F.when(now == then, "neutral").when(better, "good").when(then.isNotNull(), "bad").alias("tone"))

    metrics = F.array(metric("expenses", lower_is_better=True, average=True), metric("income", average=True),
                      metric("net"), metric("savings_rate"))
    return (per.select("person", "month", F.lead("month").over(older).alias("prev_month"), metrics.alias("metrics"))
            .select("person", "month", "prev_month", F.explode("metrics").alias("m"))
            .select("person", "month", "m.metric", "prev_month", "m.current", "m.previous", "m.change", "m.vs_avg",
                    "m.tone"))


def category_movers(rows: DataFrame, months: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` expense categories by absolute change between the last two
    complete months; categories under 25 in both months are skipped."""
    two = months.where(F.col("rank") <= 2)
    eligible = two.groupBy("person").agg(F.max("rank").alias("n")).where(F.col("n") >= 2)
    exp = (rows.where((F.col("flow") == "Expense") & F.col("category").isNotNull())
           .join(two.join(eligible.select("person"), "person", "left_semi"), ["person", "month"]))
    by_cat = exp.groupBy("person", "category").agg(
        money_sum(F.when(F.col("rank") == 1, _abs_amount())).alias("current"),
        money_sum(F.when(F.col("rank") == 2, _abs_amount())).alias("previous"))
    kept = by_cat.where(F.greatest("current", "previous") >= 25)
    delta = (F.col("current") - F.col("previous")).cast(MONEY_SUM)
    w = Window.partitionBy("person").orderBy(F.abs(F.col("delta")).desc(), F.col("category").asc())
    return (kept.withColumn("delta", delta)
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("person", "category", "current", "previous", "delta",
                    F.when(F.col("previous") != 0, ratio_pct(F.col("delta"), F.col("previous"), 1))
                    .alias("change"),
                    ((F.col("previous") == 0) & (F.col("current") > 0)).alias("is_new")))


def trailing_series(rows: DataFrame, months: DataFrame, n: int = 6) -> DataFrame:
    """Expense and income totals of the last ``n`` complete months, for
    persons with at least two complete months."""
    eligible = months.groupBy("person").agg(F.max("rank").alias("k")).where(F.col("k") >= 2)
    per = _flow_by_rank(rows, months.join(eligible.select("person"), "person", "left_semi"), n)
    return per.select("person", "month", "expenses", "income")


# Default yearly contribution caps when none (or 0) is configured.
CONTRIBUTION_DEFAULT_CAPS = {"Roth IRA": 7000, "HSA": 4400}


def contribution_progress(ledger: DataFrame, caps: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Roth IRA and HSA contributions against yearly caps for last, this and
    next year, per person (the report month range does not apply)."""
    year = as_date(as_of).year
    spark = ledger.sparkSession
    grid = literal_table(spark, [(c, y, float(cap)) for c, cap in CONTRIBUTION_DEFAULT_CAPS.items()
                                 for y in (year - 1, year, year + 1)],
                         "category string, year int, default_cap double")
    configured = caps.where(F.col("kind") == "contribution").select(
        "category", F.col("cap").alias("set_cap"))
    cats = list(CONTRIBUTION_DEFAULT_CAPS)
    sums = (ledger.where(F.col("person").isNotNull() & F.col("category").isin(cats)
                         & F.col("txn_date").between(F.lit(_dt.date(year - 1, 1, 1)),
                                                     F.lit(_dt.date(year + 1, 12, 31))))
            .groupBy("person", "category", F.year("txn_date").alias("year"))
            .agg(money_sum(F.abs("amount")).alias("contributed")))
    persons = ledger.where(F.col("person").isNotNull()).select("person").distinct()
    cells = (persons.crossJoin(F.broadcast(grid))
             .join(broadcast_if_small(configured), "category", "left")
             .join(sums, ["person", "category", "year"], "left"))
    cap = (F.when(F.col("set_cap").isNull() | (F.col("set_cap") == 0), F.col("default_cap"))
           .otherwise(F.col("set_cap"))).cast(MONEY)
    contributed = F.coalesce(F.col("contributed"), F.lit(0)).cast(MONEY_SUM)
    return cells.select(
        "person", "category", "year", contributed.alias("contributed"), cap.alias("cap"),
        F.greatest(cap - contributed, F.lit(0)).cast(MONEY_SUM).alias("remaining"),
        ratio_pct(contributed, cap, 1).alias("percent"),
        (F.col("year") == year).alias("is_current"),
        (contributed >= cap).alias("maxed"),
    )


# Discretionary categories whose outflows the opportunity-cost report grows.
DISCRETIONARY_CATEGORIES = ["Dining", "Shopping", "Entertainment", "Fun", "Subscription"]
GROWTH_RATE = 1.10


def opportunity_cost(ledger: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """What discretionary outflows would be worth at ``as_of`` had they grown
    at ten percent a year."""
    day = as_date(as_of)
    rows = ledger.where(F.col("txn_date").isNotNull() & F.col("person").isNotNull()
                        & (F.col("amount") < 0) & F.col("category").isin(DISCRETIONARY_CATEGORIES))
    years = F.greatest(F.lit(0.0), F.datediff(F.lit(day), F.col("txn_date")) / F.lit(365.25))
    grown = F.abs(F.col("amount")).cast("double") * F.pow(F.lit(GROWTH_RATE), years)
    agg = rows.groupBy("person").agg(
        F.sum(F.abs("amount")).alias("principal_d"),
        F.sum(grown).alias("fv"),
        F.min("txn_date").alias("first_date"),
        F.count("*").alias("count"))
    principal = F.col("principal_d").cast("double")
    return agg.select(
        "person", F.bround(principal, 2).alias("principal"), F.bround("fv", 2).alias("future_value"),
        F.bround(F.col("fv") - principal, 2).alias("gain"), "first_date", "count")


def account_coverage(ledger: DataFrame) -> DataFrame:
    """Per (person, account): row count and first and last dates, plus one
    total row per person (``is_total``), in one rollup pass."""
    rolled = (ledger.where(F.col("person").isNotNull())
              .rollup("person", "account")
              .agg(F.count("*").alias("rows"), F.min("txn_date").alias("first_date"),
                   F.max("txn_date").alias("last_date"),
                   F.grouping("person").alias("_gp"), F.grouping("account").alias("_ga")))
    return rolled.where(F.col("_gp") == 0).select(
        "person", "account", (F.col("_ga") == 1).alias("is_total"), "rows", "first_date", "last_date")
