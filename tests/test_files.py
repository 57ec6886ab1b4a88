"""Readers of real files. All file contents are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.sources.feed_files import landing_report, read_feed_files, resume_cursors
from ledgerspark.sources.ledger_csv import read_csv_ledgers
from ledgerspark.streaming import statement_tree as tree
from tests.helpers import ledger_df


def written(files):
    root = tempfile.mkdtemp(prefix="files-test-")
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


def test_csv_ledgers_of_old_and_new_installs(spark):
    root = written({
        "a/new.csv": "Verified,Dismissed_Categories,Account,Person,Category,Amount,Description,Date,Transaction_ID\r\n"
                     '1.0,"Pets, nan,Pets",,ann,,-3.50," two ""lines""\nand, more ",2025-01-31,t1\r\n',
        "b c/old.csv": "Transaction_ID,Date,Description,Amount,Category,Person\nt1,,Émile's,7,Gift,bob\nt0,2024-02-29,x,0.10,A,bob\n"})
    got = [tuple(r) for r in read_csv_ledgers(spark, root).orderBy("seq").collect()]
    assert got == [
        (1, "t1", dt.date(2025, 1, 31), ' two "lines"\nand, more ', Decimal("-3.50"), None, "ann", None, ["Pets"], True),
        (2, "t1", None, "Émile's", Decimal("7.00"), "Gift", "bob", "Legacy Account", [], False),
        (3, "t0", dt.date(2024, 2, 29), "x", Decimal("0.10"), "A", "bob", "Legacy Account", [], False)]


def test_unreadable_feed_pages_are_set_aside(spark):
    page = ('{"page_id":%d,"item_id":"A","cursor":"%s","next_cursor":"%s","has_more":false,"fetched_at":"2025-01-01T00:00:00Z",'
            '"added":%s,"modified":[],"removed":["x"]}')
    entry = '[{"transaction_id":"t","account_id":"a","date":"2025-01-01","amount":%s}]'
    root = written({"A/1.json": page % (1, "", "c1", entry % "2.125"), "A/2.json": page % (2, "c1", "c2", '"broken"'),
                    "A/3.json": (page % (3, "c1", "c3", "[]"))[:60], "A/4.json": "", "A/5.json": page % (5, "c1", "c5", entry % "-1")})
    connections = spark.createDataFrame([("A", ""), ("B", "kept")], "item_id string, cursor string")
    files = read_feed_files(spark, root)
    assert {r["path"][-6:]: r["text"] for r in files.where("page is null").collect()}.keys() == {"2.json", "3.json"}
    got = {r["item_id"]: tuple(r)[1:] for r in landing_report(files, connections).collect()}
    assert got == {"A": (2, 2, 2, 0, 2, Decimal("-1.12"), "c5"), "B": (0, 0, 0, 0, 0, Decimal(0), "kept")}


def test_resume_cursor_of_long_and_circular_chains(spark):
    links = [("long", i, str(i), str(i + 1), i > 20) for i in range(40)] + [
        ("ring", 7, "a", "b", False), ("ring", 8, "b", "c", False), ("ring", 9, "c", "a", False), ("ring", 3, "b", "z", True)]
    pages = spark.createDataFrame(links, "item_id string, page_id bigint, cursor string, next_cursor string, has_more boolean")
    connections = spark.createDataFrame([("long", "5"), ("ring", "a"), ("lost", "q")], "item_id string, cursor string")
    got = {r["item_id"]: r["cursor"] for r in resume_cursors(pages, connections).collect()}
    # Page 3 comes before page 8 with the same cursor and leads nowhere.
    assert got == {"long": "21", "ring": "b", "lost": "q"}


def test_tree_runs_read_every_file_once(spark):
    statement = "Date,Description,Amount\n2025-01-0%d,COFFEE & MORE,-4.00\n2025-01-09,SHARED,-1.00\n"
    root, state = written({"1/users/ann/raw/bank/main account+1.csv": statement % 1}), tempfile.mkdtemp(prefix="tree-state-")
    ledger = ledger_df(spark, [])
    assert tree.read_new_files(spark, root, state) == 1
    for path, text in {"2/users/ann/raw/credit_cards/Card.CSV": statement % 2, "3/users/ann/raw/bank/bad.csv": "nothing here\n",
                       "4/users/ann/raw/other/x.csv": statement % 3, "5/users/ann/raw/bank/notes.txt": "no statement"}.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w") as f:
            f.write(text)
    assert tree.read_new_files(spark, root, state) == 2
    tree.read_new_files(spark, root, state)
    log = tree.file_log(spark, state)
    assert log.count() == 4 and log.agg(F.max("run")).first()[0] == 2
    accounts = {r["file_id"]: r["account"] for r in tree.parsed_files(log)[0].collect()}
    assert accounts == {1: "Main Account+1", 2: "Card", 3: "Bad"}
    report = tree.import_report(log, ledger)
    got = {r["file_id"]: tuple(r)[1:] for r in report.collect()}
    # Rows get their hashed id when they are parsed, which the summaries do not repeat.
    assert "md5" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert got == {1: (1, "imported", 2, 2, Decimal("-5.00")), 2: (2, "imported", 2, 2, Decimal("-5.00")),
                   3: (2, "rejected", 0, 0, Decimal("0.00"))}
