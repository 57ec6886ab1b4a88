"""Small ledgers built inside tests."""

import datetime as dt
from decimal import Decimal

LEDGER_SCHEMA = ("seq bigint, txn_id string, txn_date date, description string, amount decimal(18,2), "
                 "category string, person string, account string, dismissed string, verified string, "
                 "confidence double")


def ledger_df(spark, rows):
    """rows: dicts with any ledger fields; the rest default."""
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((
            r.get("seq", i), r.get("txn_id", f"t{i}"), r.get("txn_date"), r.get("description"),
            Decimal(str(r["amount"])) if r.get("amount") is not None else None, r.get("category"),
            r.get("person", "tester"), r.get("account", "Test Card"), r.get("dismissed"), r.get("verified"),
            r.get("confidence")))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def monthly(start: dt.date, n: int, day: int):
    """``n`` dates on ``day`` of consecutive months from ``start``."""
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, day))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def taxonomy_df(spark, rows=()):
    return spark.createDataFrame(list(rows), "category string, type string")
