"""Automatic categorisation, review queues and charge lists on built rows.

Merchants, amounts and dates are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators import classifier
from ledgerspark.plans import rules as rule_jobs
from ledgerspark.plans.common import table
from tests.helpers import ledger_df

OPEN = "Uncategorized"
# description, amount, stored category, account, verified, expected category
SWEPT = [
    ("ZORBLAX", -5, OPEN, "Checking", False, "Hobby"),
    ("ZORBLAX DOWNTOWN", -5, OPEN, "Checking", False, "Hobby"),
    ("ZORBLAX", -5, "Dining", "Checking", False, "Dining"),
    ("QUILLON", -5, OPEN, "Checking", False, OPEN),
    ("QUILLON BAKERY", -5, OPEN, "Checking", False, "Dining"),
    ("VENDIMO", -20, OPEN, "Checking", False, "Gas"),
    ("VENDIMO", 20, OPEN, "Checking", False, OPEN),
    ("VENDIMO", 20, OPEN, "Plastic", False, "Gas"),
    ("VENDIMO REFUND", 20, OPEN, "Checking", False, "Income"),
    ("card payment thank you", -50, OPEN, "Checking", False, "Transfer"),
    ("payment from anna", 50, OPEN, "Checking", False, "Income"),
    ("monthly wages", 900, OPEN, "Checking", False, "Income"),
    ("music subscription", -9, OPEN, "Checking", False, "Subscription"),
    ("corner bakery", -8, OPEN, "Checking", False, "Dining"),
    ("corner bakery market", 8, OPEN, "Checking", False, OPEN),
    ("corner bakery", 8, OPEN, "Plastic", False, "Dining"),
    ("subway kiosk", -8, OPEN, "Checking", False, "Dining"),
    ("clothing hall", -30, OPEN, "Checking", False, "Shopping"),
    ("village supermarket", -30, OPEN, "Checking", False, "Groceries"),
    ("city parking", -3, OPEN, "Checking", False, "Travel"),
    ("gasoline stop", -40, OPEN, "Checking", False, "Gas"),
    ("plain name", 20, "Dining", "Checking", False, OPEN),
    ("plain name", 20, "Dining", "Checking", True, "Dining"),
    ("plain name", 20, "Dining", "Plastic", False, "Dining"),
    (None, -1, OPEN, "Checking", False, OPEN),
]


def swept_tables(spark):
    ledger = ledger_df(spark, [{"description": d, "amount": a, "category": c, "account": acc, "verified": str(v)}
                               for d, a, c, acc, v, _ in SWEPT]).withColumn("verified", F.col("verified") == "True")
    merchant_rules = spark.createDataFrame([(1, "ZORBLAX", "Hobby"), (2, "QUILLON", " "), (3, "VENDIMO", "Gas")],
                                           "rule_order bigint, merchant string, category string")
    declared = spark.createDataFrame([("Plastic", "Credit Card", "tester")], "name string, type string, owner string")
    return ledger, merchant_rules, declared


def test_sweep_job_changes_categories_only(spark, sf001):
    before = table(spark, sf001, "ledger")
    after = rule_jobs.ledger_sweep_job(spark, sf001)
    fixed = ["seq", "txn_id", "txn_date", "description", "amount", "person", "account"]
    assert after.count() == before.count()
    assert after.select(fixed).exceptAll(before.select(fixed)).isEmpty()


def test_review_queue_order(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, "ann", day, 0.7), (2, "ann", None, 0.9), (3, "ann", day, 0.9), (4, "ann", day, 0.9),
            (5, "bob", None, 0.0), (6, None, day, 1.0)]
    suggestions = spark.createDataFrame(rows, "seq bigint, person string, txn_date date, confidence double").select(
        "*", F.lit("t").alias("txn_id"), F.lit("Pets").alias("suggestion"), F.when(F.col("seq") == 3, 1).otherwise(-1).alias("amount"))
    queue = classifier.review_queue(suggestions, k=3).collect()
    assert sorted((r["person"], r["rank"], r["seq"], r["type"]) for r in queue) == [
        ("ann", 1, 3, "Income"), ("ann", 2, 4, "Expense"), ("ann", 3, 2, "Expense"), ("bob", 1, 5, "Expense")]
