"""Reports on small ledgers worked out by hand."""

import datetime as dt

from ledgerspark.operators import reports
from ledgerspark.operators.scope import complete_months
from ledgerspark.operators.taxonomy import enrich, taxonomy_merge
from ledgerspark.plans import advice
from ledgerspark.plans import reports as reports_job
from ledgerspark.sources.ledger import ledger_scan
from tests.helpers import ledger_df, taxonomy_df


def _rows(spark, rows, with_merchant=False):
    ledger = ledger_scan(ledger_df(spark, rows))
    return enrich(ledger, taxonomy_merge(taxonomy_df(spark)), with_merchant)


def test_every_month_against_the_one_before(spark):
    spent = {1: 100, 2: 200, 4: 150, 5: 150}
    rows = _rows(spark, [dict(txn_date=dt.date(2025, m, 3), description="SHOP", amount=-a, category="Groceries")
                         for m, a in spent.items()])
    months = complete_months(rows, "2025-06-15")
    got = {r["month"]: r for r in reports.month_over_month_all(rows, months).where("metric = 'expenses'").collect()}
    assert [got[m]["prev_month"] for m in sorted(got)] == [None, "2025-01", "2025-02", "2025-04"]
    assert [got[m]["change"] for m in sorted(got)] == [None, 100.0, -25.0, 0.0]
    assert [got[m]["vs_avg"] for m in sorted(got)] == [None, 100.0, 0.0, 0.0]
    assert [got[m]["tone"] for m in sorted(got)] == [None, "bad", "good", "neutral"]


def test_merchant_without_spending_has_no_percent(spark):
    rows = _rows(spark, [dict(txn_date=dt.date(2025, 1, 3), description="SHOP", amount=0, category="Groceries")], True)
    assert [r["percent"] for r in reports.top_merchants(rows).collect()] == [0]


def test_all_profiles_within_a_month_range(spark, sf001):
    each = reports_job.monthly_cashflow_job(spark, sf001).where("month between '2024-03' and '2024-08'").collect()
    values = {"ledgerspark.profiles": "all", "ledgerspark.report_start": "2024-03", "ledgerspark.report_end": "2024-08"}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        together = reports_job.monthly_cashflow_job(spark, sf001).collect()
    finally:
        for k in values:
            spark.conf.unset(k)
    months = {r["month"] for r in each}
    assert months and {r["person"] for r in together} == {"All Users"}
    assert {r["month"]: (r["income"], r["expenses"], r["savings"]) for r in together} == {
        m: tuple(sum(r[c] for r in each if r["month"] == m) for c in ("income", "expenses", "savings")) for m in months}


def test_alerts_and_score_share_written_sums(spark, sf001):
    """What they return is computed from written aggregates, not from the ledger."""
    for job in (advice.savings_advice_job, advice.health_score_job):
        files = job(spark, sf001).inputFiles()
        assert files and not [f for f in files if "/ledger.parquet" in f]
