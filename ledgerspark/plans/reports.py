"""Report jobs: each reads the stored tables under ``base_dir`` and returns
one report for every person. Parameters (as-of day, search text, month
range) come from the session settings, see ``ledgerspark.session``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import reports, scope, search
from ledgerspark.operators.taxonomy import flow_types, taxonomy_merge
from ledgerspark.plans import common
from ledgerspark.session import setting
from ledgerspark.sources.ledger import ledger_scan
from ledgerspark.sources.tables import read_table


def ledger_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ledger rows with decoded verified flag and dismissed list."""
    return ledger_scan(read_table(spark, base_dir, "ledger"))


def merchant_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant key of every ledger row."""
    from pyspark.sql import functions as F
    from ledgerspark.functions.text import merchant_key
    return read_table(spark, base_dir, "ledger").select(
        "seq", merchant_key(F.col("description")).alias("merchant"))


def taxonomy_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective category-to-type taxonomy."""
    return taxonomy_merge(read_table(spark, base_dir, "taxonomy"))


def flow_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month and cash-flow type of every ledger row."""
    return flow_types(read_table(spark, base_dir, "ledger"), common.taxonomy(spark, base_dir))


def scoped_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated rows of the configured person within the configured months."""
    from pyspark.sql import functions as F
    from ledgerspark.functions.dates import month_of
    out = scope.scoped_ledger(read_table(spark, base_dir, "ledger"),
                              setting(spark, "start_month") or None,
                              setting(spark, "end_month") or None,
                              setting(spark, "person") or None)
    return out.select("seq", month_of(F.col("txn_date")).alias("month"), "person", "amount", "category")


def card_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased account names treated as credit cards."""
    return scope.card_accounts(read_table(spark, base_dir, "ledger"),
                               read_table(spark, base_dir, "declared_accounts"))


def complete_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked complete months per person."""
    return common.months(spark, base_dir)


def ledger_dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct months and profiles of the ledger."""
    return scope.ledger_dimensions(read_table(spark, base_dir, "ledger"))


def monthly_cashflow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Income, expense and savings totals per person and month."""
    return reports.monthly_cashflow(common.rows(spark, base_dir))


def cashflow_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals and savings rate per person."""
    return reports.cashflow_kpis(common.rows(spark, base_dir))


def category_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per category within income, expense and savings, with shares."""
    return reports.category_breakdown(common.rows(spark, base_dir))


def account_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense totals per account with whole-percent shares."""
    return reports.account_breakdown(common.rows(spark, base_dir))


def top_merchants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five spending merchants and income sources per person."""
    return reports.top_merchants(common.rows(spark, base_dir, with_merchant=True))


def top_merchants_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five merchants per person, flow and category."""
    return reports.top_merchants_by_category(common.rows(spark, base_dir, with_merchant=True))


def budget_tracking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest month's spending per category against budget caps."""
    return reports.budget_tracking(common.rows(spark, base_dir), read_table(spark, base_dir, "caps"))


def net_worth_trajectory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of monthly income minus expenses per person."""
    return reports.net_worth_trajectory(reports.monthly_cashflow(common.rows(spark, base_dir)))


def month_over_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last two complete months compared on spending, income, net and savings rate."""
    rows = common.rows(spark, base_dir)
    return reports.month_over_month(rows, common.months(spark, base_dir, rows))


def month_over_month_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete month compared with the one before it, for every person."""
    rows = common.rows(spark, base_dir)
    return reports.month_over_month_all(rows, common.months(spark, base_dir, rows))


def category_movers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five expense categories that changed most between the last two complete months."""
    rows = common.rows(spark, base_dir)
    return reports.category_movers(rows, common.months(spark, base_dir, rows))


def trailing_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense and income totals of the last six complete months."""
    rows = common.rows(spark, base_dir)
    return reports.trailing_series(rows, common.months(spark, base_dir, rows))


def contribution_progress_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roth IRA and HSA contributions against yearly caps."""
    return reports.contribution_progress(common.ledger(spark, base_dir), read_table(spark, base_dir, "caps"),
                                         setting(spark, "as_of"))


def opportunity_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What discretionary spending would be worth at ten percent a year."""
    return reports.opportunity_cost(common.ledger(spark, base_dir), setting(spark, "as_of"))


def account_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and date coverage per person and account, with totals."""
    return reports.account_coverage(read_table(spark, base_dir, "ledger"))


def categorized_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest categorised rows matching the configured search text."""
    return search.categorized_search(read_table(spark, base_dir, "ledger"), setting(spark, "search"))


def keyword_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest rows whose description holds the configured keyword."""
    return search.keyword_search(read_table(spark, base_dir, "ledger"), setting(spark, "keyword"),
                                 int(setting(spark, "limit")))


def keyword_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword matches split by sign and by category, per person."""
    return search.keyword_summary(read_table(spark, base_dir, "ledger"), setting(spark, "keyword"))


def taxonomy_migrate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename one category of the saved taxonomy (and drop any configured
    extra ones) and apply the change to the ledger."""
    from pyspark.sql import functions as F
    from ledgerspark.operators.taxonomy import taxonomy_migrate
    saved = read_table(spark, base_dir, "taxonomy")
    old_name, new_name = setting(spark, "rename_from"), setting(spark, "rename_to")
    dropped = [c.strip() for c in setting(spark, "drop_categories").split(",") if c.strip()]
    names = saved.select(F.trim("category").alias("category")).where(
        F.col("category").isNotNull() & (F.col("category") != "")).distinct()
    names = names.select(F.when(F.col("category") == old_name, F.lit(new_name))
                         .otherwise(F.col("category")).alias("category"))
    if dropped:
        names = names.where(~F.col("category").isin(dropped))
    return taxonomy_migrate(read_table(spark, base_dir, "ledger"), saved, names)
