"""Streaming ingest: any batch split, stop and restart give the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from ledgerspark.plans import streams as stream_jobs
from ledgerspark.sources.ledger import ledger_scan
from ledgerspark.streaming import feed as feed_stream
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _texts(df):
    return sorted(map(str, df.collect()))


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    part = [f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/{name}/{part}", f"{folder}/{name}.parquet")


ENTRY = ("struct<transaction_id:string,account_id:string,merchant_name:string,name:string,"
         "authorized_date:date,date:date,amount:double>")
PAGES = (f"page_id bigint, item_id string, cursor string, next_cursor string, has_more boolean, "
         f"fetched_at timestamp, added array<{ENTRY}>, modified array<{ENTRY}>, removed array<string>")
CONNECTIONS = ("item_id string, person string, institution_name string, cursor string, "
               "accounts array<struct<account_id:string,official_name:string,name:string,mask:string>>")
DAY = dt.date(2025, 3, 1)


def _page(spark, *rows):
    """Pages (page_id, item_id, cursor, next_cursor, added, modified, removed)."""
    return spark.createDataFrame([(p, i, a, b, False, dt.datetime(2025, 3, 2, p), add, mod, rem)
                                  for p, i, a, b, add, mod, rem in rows], PAGES)


def _folder_tables(spark, source, names):
    """A copy of stored tables in which each is a folder of part files."""
    base = tempfile.mkdtemp(prefix="folder-tables-")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            df = spark.read.parquet(f"{source}/{name}")
            df.repartition(3).write.parquet(f"{base}/{name}") if name[:-8] in names else os.symlink(f"{source}/{name}", f"{base}/{name}")
    return base


def test_feed_stream_without_pages_leaves_the_ledger(spark):
    files = data_dir("sf0.001")
    base = _folder_tables(spark, files, [])
    os.unlink(f"{base}/feed_pages.parquet")
    spark.read.parquet(f"{files}/feed_pages.parquet").limit(0).write.parquet(f"{base}/feed_pages.parquet")
    got = stream_jobs.feed_stream_sync_job(spark, base)
    assert _texts(got) == _texts(ledger_scan(spark.read.parquet(f"{files}/ledger.parquet")).select(*got.columns))


def test_old_pages_before_a_gap_are_not_new(spark):
    links = [(1, "", "c1"), (4, "c3", "c4"), (5, "c4", "c4")]
    pages = _page(spark, *[(p, "A", a, b, [], [], []) for p, a, b in links])
    conns = spark.createDataFrame([("A", "ann", None, "c3", [])], CONNECTIONS)
    assert sorted(r["page_id"] for r in feed_stream.new_pages(pages, conns).collect()) == [4, 5]


def test_cursor_cycle_is_an_error(spark):
    pages = _page(spark, *[(p, "A", a, b, [], [], []) for p, a, b in [(1, "x", "y"), (2, "y", "x")]])
    with pytest.raises(ValueError, match="connection A"):
        feed_stream.chain_positions(pages)
