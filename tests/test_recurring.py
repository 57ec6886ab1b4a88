"""Recurring detection on small built ledgers."""

import datetime as dt

from ledgerspark.functions.text import merchant_key
from ledgerspark.plans import recurring as recurring_jobs
from tests.helpers import monthly

START = dt.date(2025, 3, 1)


def test_merchant_alias_spellings(spark):
    df = spark.createDataFrame([("CLASSPASS MONTHLY",), ("CLASSPASS MONTHLY MISSOULA",), ("CLASSPASS*MONTHLY",)],
                               "d string")
    keys = {r[0] for r in df.select(merchant_key(df["d"])).collect()}
    assert keys == {"CLASSPASS"}


def test_merchant_key_cleanup(spark):
    cases = [
        (None, "UNKNOWN"),
        ("STARBUCKS STORE #123 IRVINE CA", "STARBUCKS"),
        ("CORNER PIZZA 4411 PENDING", "CORNER PIZZA"),
        ("SQ *GREEN VALLEY MARKET TX", "SQ GREEN VALLEY"),
        ("12345", ""),
        ("DISCOVER E-PAYMENT", "DISCOVER PYMT"),
        ("DISCOVER IT CARD", "DISCOVER IT CARD"),
        ("nullXXXX1234 ACME CO", "ACME CO"),
        ("café délice #4 paris", "CAF D LICE"),
    ]
    df = spark.createDataFrame(cases, "d string, want string")
    got = df.select(merchant_key(df["d"]).alias("k"), "want").collect()
    assert [r["k"] for r in got] == [r["want"] for r in got]


def _monthly_rows(name, day, amount, category, tag="m"):
    return [dict(txn_id=f"{tag}{i}", txn_date=d, description=name, amount=amount, category=category)
            for i, d in enumerate(monthly(START, 6, day))]


def test_history_keys_each_row_once(sf001, spark):
    """Merchant keys come from written rows, not again for every join."""
    plan = recurring_jobs.recurring_history_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan
