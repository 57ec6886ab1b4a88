"""Substring joins, global numbering and cursor chains against brute force."""

import random

from pyspark.sql import functions as F
from ledgerspark.operators.ordering import global_row_number
from ledgerspark.streaming.feed import chain_positions, new_pages


def _pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.select(a, b).collect())


def test_global_row_number_is_consecutive(spark):
    rng = random.Random(3)
    vals = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "a int, b int")
    got = global_row_number(df, [F.col("a"), F.col("b")], "n", partitions=7).collect()
    by_n = sorted(got, key=lambda r: r["n"])
    assert [r["n"] for r in by_n] == list(range(1, 501))
    assert [(r["a"], r["b"]) for r in by_n] == sorted(vals)


def _pages(spark, rows):
    schema = ("page_id bigint, item_id string, cursor string, next_cursor string, has_more boolean, "
              "fetched_at timestamp, added array<struct<transaction_id:string,account_id:string,"
              "merchant_name:string,name:string,authorized_date:date,date:date,amount:double>>, "
              "modified array<struct<transaction_id:string,account_id:string,merchant_name:string,name:string,"
              "authorized_date:date,date:date,amount:double>>, removed array<string>")
    import datetime as dt
    full = [(pid, item, cur, nxt, True, dt.datetime(2025, 1, 1) + dt.timedelta(hours=pid), [], [], [])
            for pid, item, cur, nxt in rows]
    return spark.createDataFrame(full, schema)


def test_chain_positions_and_new_pages(spark):
    # Chain A: '' -> c1 -> c2 -> c3 -> c4 (page ids shuffled); chain B: '' -> d1.
    rows = [(13, "A", "c2", "c3"), (11, "A", "", "c1"), (14, "A", "c3", "c4"), (12, "A", "c1", "c2"),
            (21, "B", "", "d1"), (12, "A", "c1", "c2")]
    pages = _pages(spark, rows)
    hops = {r["page_id"]: r["hops"] for r in chain_positions(pages).collect()}
    assert hops == {11: 3, 12: 2, 13: 1, 14: 0, 21: 0}
    conns = spark.createDataFrame([("A", "p1", "c2"), ("B", "p2", ""), ("C", "p3", "zz")],
                                  "item_id string, person string, cursor string")
    fresh = sorted(r["page_id"] for r in new_pages(pages, conns).collect())
    assert fresh == [13, 14, 21]
    only_p2 = sorted(r["page_id"] for r in new_pages(pages, conns, "p2").collect())
    assert only_p2 == [21]
