"""The budget watch gives the same first crossings however the ledger is cut
into batches."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark.streaming import budgets
from tests.helpers import ledger_df, taxonomy_df

CAPS = {"Dining": Decimal("100.00"), "Gas": Decimal("33.33")}


def _ledger_rows():
    """Invented charges and refunds that cross levels, fall back and cross again."""
    rng = random.Random(5)
    rows = []
    for seq in range(1, 241):
        rows.append(dict(
            seq=seq, txn_id=f"t{seq % 200}", person=rng.choice(["ann", "ann", "bob", None]),
            txn_date=rng.choice([None, *[dt.date(2025, m, d) for m in (1, 2, 3) for d in (1, 28)]]),
            amount=rng.choice([None, "-3.33", "-8.10", "-21.00", "17.50", "0"]),
            category=rng.choice(["Dining", "Gas", "dining", "Salary", "Pets", None])))
    return rows + [dict(seq=241, person="eve", txn_date=dt.date(2025, 1, 1), amount="-100", category="Dining")]


def _sequential(rows):
    spent, first = {}, {}
    for r in rows:
        if r["category"] not in CAPS or r["txn_date"] is None or r["person"] is None:
            continue
        key = (r["person"], r["txn_date"].strftime("%Y-%m"), r["category"])
        spent[key] = spent.get(key, Decimal(0)) - Decimal(r["amount"] or 0)
        for level in (85, 100):
            if spent[key] * 100 >= CAPS[r["category"]] * level:
                first.setdefault((*key, level), (r["seq"], r["txn_date"], spent[key]))
    return sorted((*k, *v) for k, v in first.items())


def _caps(spark):
    return spark.createDataFrame([("budget", c, v) for c, v in CAPS.items()] + [("budget", "Pets", Decimal(0)), ("contribution", "Pets", Decimal(5))],
                                 "kind string, category string, cap decimal(18,2)")


def _watch(spark, folder, state, **options):
    budgets.start_budget_watch(spark, folder, state, taxonomy_df(spark, [("Salary", "Income")]), _caps(spark),
                               table_glob="*.parquet", **options).awaitTermination()
    return sorted(tuple(r) for r in budgets.reached_levels(spark, state).collect())


@pytest.mark.parametrize("cuts", [[241], [70, 71, 241]])
def test_any_batches_and_restarts_equal_a_sequential_pass(spark, cuts):
    rows, base, start = _ledger_rows(), tempfile.mkdtemp(prefix="watch-test-"), 0
    for end in cuts:
        ledger_df(spark, rows[start:end]).write.parquet(f"{base}/landing/upto{end:03}.parquet")
        got = _watch(spark, f"{base}/landing", f"{base}/state")
        assert got == _sequential(rows[:end])
        start = end
    assert {r[3] for r in got if r[0] == "eve"} == {85, 100}
    assert _watch(spark, f"{base}/landing", f"{base}/state") == got


def test_small_blocks_give_the_same_levels(spark):
    rows = _ledger_rows()
    spending = budgets.budget_rows(ledger_df(spark, rows), taxonomy_df(spark, [("Salary", "Income")]), _caps(spark))
    none = spending.limit(0).select(*budgets.BUDGET, "spent")
    got = budgets.levels_reached(spending, none, block_rows=7).select(*budgets.BUDGET, "level", "seq", "txn_date", "spent")
    assert sorted(tuple(r) for r in got.collect()) == _sequential(rows)


def test_rows_that_arrive_out_of_order_stop_the_watch(spark):
    rows, base = _ledger_rows(), tempfile.mkdtemp(prefix="watch-test-")
    ledger_df(spark, rows[100:]).write.parquet(f"{base}/landing/a.parquet")
    before = _watch(spark, f"{base}/landing", f"{base}/state")
    ledger_df(spark, rows[:100]).write.parquet(f"{base}/landing/b.parquet")
    with pytest.raises(StreamingQueryException, match="arrived after it"):
        _watch(spark, f"{base}/landing", f"{base}/state")
    assert sorted(tuple(r) for r in budgets.reached_levels(spark, f"{base}/state").collect()) == before
