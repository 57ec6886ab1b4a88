"""Alert and health-score jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import alerts, health
from ledgerspark.plans import common
from ledgerspark.plans.recurring import recurring_items
from ledgerspark.sources.sinks import write_once


def _inputs(spark: SparkSession, base_dir: str):
    # Every alert and pillar reads these sums; the ledger is read for them once.
    rows = write_once(alerts.advice_rows(common.rows(spark, base_dir)), "advice-rows")
    return rows, common.months(spark, base_dir, rows)


def alert_cash_cushion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons whose estimated cash covers under 1.5 months of average net spending."""
    return alerts.alert_cash_cushion(alerts.advice_rows(common.rows(spark, base_dir)))


def alert_savings_target_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """This month's savings rate per person against 20%, with a weekly top-up when short."""
    return alerts.alert_savings_target(*_inputs(spark, base_dir))


def alert_budget_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget categories at 85% or more of a positive cap this month."""
    return alerts.alert_budget(*_inputs(spark, base_dir), common.table(spark, base_dir, "caps"))


def alert_savings_routing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of this month's Zelle income suggested for savings, per person."""
    return alerts.alert_savings_routing(*_inputs(spark, base_dir))


def alert_spending_spike_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense categories this month well above their mean of the previous months."""
    return alerts.alert_spending_spike(*_inputs(spark, base_dir))


def alert_subscriptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons whose active subscriptions cost more than 75 a month, with the two costliest."""
    return alerts.alert_subscriptions(recurring_items(spark, base_dir, with_history=False))


def alert_category_thresholds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy dining and a large uncategorised total this month, per person."""
    return alerts.alert_category_thresholds(*_inputs(spark, base_dir))


def all_advice(rows: DataFrame, months: DataFrame, caps: DataFrame, items: DataFrame) -> DataFrame:
    """Every alert per person in fixed order, or one info row, from the
    advice rows, ranked months, caps and recurring items."""
    return alerts.savings_advice(
        rows.select("person").distinct(),
        alerts.alert_cash_cushion(rows), alerts.alert_savings_target(rows, months),
        alerts.alert_budget(rows, months, caps), alerts.alert_savings_routing(rows, months),
        alerts.alert_spending_spike(rows, months), alerts.alert_subscriptions(items),
        alerts.alert_category_thresholds(rows, months))


def savings_advice_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert per person in fixed order, or one info row."""
    rows, months = _inputs(spark, base_dir)
    return all_advice(rows, months, common.table(spark, base_dir, "caps"),
                      recurring_items(spark, base_dir, with_history=False))


def health_savings_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Savings-rate pillar of the health score (last three complete months)."""
    return health.health_savings_rate(*_inputs(spark, base_dir))


def health_cash_cushion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash-cushion pillar: months of spending covered by estimated cash."""
    return health.health_cash_cushion(*_inputs(spark, base_dir))


def health_budget_adherence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget-adherence pillar for the latest complete month."""
    return health.health_budget_adherence(*_inputs(spark, base_dir), common.table(spark, base_dir, "caps"))


def health_subscription_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription-load pillar: active subscription burden against recent income."""
    return health.health_subscription_load(*_inputs(spark, base_dir),
                                           recurring_items(spark, base_dir, with_history=False))


def health_spending_stability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending-stability pillar: variation of the last six complete months' spending."""
    return health.health_spending_stability(*_inputs(spark, base_dir))


def scored_health(rows: DataFrame, months: DataFrame, caps: DataFrame, items: DataFrame) -> DataFrame:
    """Weighted health score, grade and weakest pillar per person, from the
    advice rows, ranked months, caps and recurring items."""
    return health.health_score({
        "savings_rate": health.health_savings_rate(rows, months),
        "cash_cushion": health.health_cash_cushion(rows, months),
        "budget_adherence": health.health_budget_adherence(rows, months, caps),
        "subscription_load": health.health_subscription_load(rows, months, items),
        "spending_stability": health.health_spending_stability(rows, months),
    })


def health_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted health score, grade and weakest pillar per person."""
    rows, months = _inputs(spark, base_dir)
    return scored_health(rows, months, common.table(spark, base_dir, "caps"),
                         recurring_items(spark, base_dir, with_history=False))
