"""Properties: partitioning does not change results, merges are idempotent,
one person's report equals the all-person report filtered to that person."""

from pyspark.sql import functions as F

from ledgerspark.operators import quality, reports
from ledgerspark.operators.taxonomy import enrich, taxonomy_merge, taxonomy_migrate
from ledgerspark.sources.ledger import ledger_scan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    ledger = ledger_scan(spark.read.parquet(f"{sf001}/ledger.parquet"))
    tax = taxonomy_merge(spark.read.parquet(f"{sf001}/taxonomy.parquet"))
    base = _rows(reports.cashflow_kpis(enrich(ledger, tax)))
    assert _rows(reports.cashflow_kpis(enrich(ledger.repartition(13, "txn_id"), tax))) == base
    assert _rows(reports.cashflow_kpis(enrich(ledger.coalesce(1), tax))) == base


def test_one_person_equals_filtered_all(spark, sf001):
    ledger = ledger_scan(spark.read.parquet(f"{sf001}/ledger.parquet"))
    tax = taxonomy_merge(spark.read.parquet(f"{sf001}/taxonomy.parquet"))
    everyone = reports.monthly_cashflow(enrich(ledger, tax)).where(F.col("person") == "joint")
    alone = reports.monthly_cashflow(enrich(ledger.where(F.col("person") == "joint"), tax))
    assert _rows(everyone) == _rows(alone)


def test_merges_are_idempotent(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/ledger.parquet")
    once = quality.ledger_upsert(ledger)
    assert _rows(quality.ledger_upsert(once)) == _rows(once)
    first = quality.ledger_append_new(ledger).drop("rows_in_group")
    again = quality.ledger_append_new(first).drop("rows_in_group")
    assert _rows(again) == _rows(first)


def test_taxonomy_migration_rename_and_fallback(spark):
    saved = spark.createDataFrame([("Dining", "Expense"), (" Pets ", "Expense"), ("Uncategorized", "Expense")],
                                  "category string, type string")
    ledger = spark.createDataFrame([(1, "Dining"), (2, "Pets"), (3, "dining"), (4, None)],
                                   "seq bigint, category string")
    rename = spark.createDataFrame([("Eating Out",), ("Pets",)], "category string")
    assert _rows(taxonomy_migrate(ledger, saved, rename)) == [(1, "Eating Out"), (2, "Pets"), (3, "dining"),
                                                             (4, None)]
    two_gone = spark.createDataFrame([("Eating Out",)], "category string")
    assert _rows(taxonomy_migrate(ledger, saved, two_gone)) == [(1, "Uncategorized"), (2, "Uncategorized"),
                                                               (3, "dining"), (4, None)]
