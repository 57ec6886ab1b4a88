"""Ledger decoding, taxonomy and flow types on built rows, odd values included."""

import datetime as dt

from ledgerspark.operators.taxonomy import flow_types, taxonomy_merge
from ledgerspark.sources.ledger import ledger_scan
from tests.helpers import ledger_df, taxonomy_df


def test_verified_and_dismissed_decoding(spark):
    rows = [
        dict(verified="True", dismissed=" Gas, gas ,,nan, Gas,Dining "),
        dict(verified=" 1.0 ", dismissed=None),
        dict(verified="yes", dismissed=""),
        dict(verified="FALSE", dismissed="nan"),
        dict(verified=None, dismissed=" , "),
        dict(verified="0", dismissed="Travel"),
    ]
    got = ledger_scan(ledger_df(spark, rows)).orderBy("seq").collect()
    assert [r["verified"] for r in got] == [True, True, True, False, False, False]
    assert [r["dismissed"] for r in got] == [["Gas", "gas", "Dining"], [], [], [], [], ["Travel"]]


def test_taxonomy_merge_cleans_and_keeps_defaults(spark):
    saved = taxonomy_df(spark, [(" Side Gig ", "income"), ("Dining", "transfer"), (None, "Expense"),
                                ("  ", "Expense"), ("Pets", None), ("Odd", " weird TYPE ")])
    got = {(r["category"], r["type"]) for r in taxonomy_merge(saved).collect()}
    assert ("Side Gig", "Income") in got
    assert ("Dining", "Transfer") in got and ("Dining", "Expense") in got
    assert ("Odd", "Weird type") in got
    assert ("Uncategorized", "Expense") in got
    assert not any(c is None or c.strip() == "" for c, _ in got)


def test_flow_precedence(spark):
    tax = taxonomy_merge(taxonomy_df(spark, [("Dining", "Transfer"), ("Bonus", "Income"), ("Bonus", "Savings")]))
    rows = [
        dict(category="Dining", amount=-5, txn_date=dt.date(2025, 1, 2)),
        dict(category="Bonus", amount=5, txn_date=dt.date(2025, 1, 2)),
        dict(category="Uncategorized", amount=5, txn_date=None),
        dict(category="Uncategorized", amount=-5, txn_date=dt.date(2025, 1, 2)),
        dict(category=" Salary", amount=5, txn_date=dt.date(2025, 1, 2)),
        dict(category=None, amount=5, txn_date=dt.date(2025, 1, 2)),
        dict(category="Salary", amount=-5, txn_date=dt.date(2025, 1, 2)),
    ]
    got = flow_types(ledger_df(spark, rows), tax).orderBy("seq").collect()
    assert [r["flow"] for r in got] == ["Transfer", "Savings", "Income", "Expense", "Expense", "Expense", "Income"]
    assert got[2]["month"] is None and got[0]["month"] == "2025-01"
