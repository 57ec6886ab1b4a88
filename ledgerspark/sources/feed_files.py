"""Bank feed pages landed as JSON files, ``<root>/<connection>/<page>.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.sinks import write_once

_ENTRIES = ("array<struct<transaction_id: string, account_id: string, merchant_name: string, name: string, "
            "authorized_date: date, date: date, amount: double>>")
PAGE = (f"page_id bigint, item_id string, cursor string, next_cursor string, has_more boolean, fetched_at timestamp, "
        f"added {_ENTRIES}, modified {_ENTRIES}, removed array<string>")


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """(item_id, path, text, page): every landed file with the connection its
    folder names. ``page`` is null if the text is no page with the expected
    types."""
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json")
             .select(F.col("value").alias("text"), F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path")))
    parsed = F.from_json("text", f"{PAGE}, unreadable string", {"columnNameOfCorruptRecord": "unreadable"})
    page = F.when(F.col("parsed.unreadable").isNull() & F.col("parsed.page_id").isNotNull(), F.col("parsed").dropFields("unreadable"))
    return (files.withColumn("parsed", parsed)
            .select(F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("item_id"), "path", "text", page.alias("page")))


def resume_cursors(pages: DataFrame, connections: DataFrame) -> DataFrame:
    """(item_id, cursor) from which each connection goes on.

    From the saved cursor, every page leads to the one that has its
    ``next_cursor`` (the smallest page_id of several), until there is none or
    it was visited before. The last page visited that has no more to come
    gives the cursor. Each round doubles the number of pages known to be on
    the way, so long chains need few rounds.
    """
    by_cursor = pages.groupBy("item_id", "cursor").agg(F.min("page_id").alias("to"))
    leap = write_once(pages.join(by_cursor.select("item_id", F.col("cursor").alias("next_cursor"), "to"), ["item_id", "next_cursor"])
                      .select("item_id", F.col("page_id").alias("from"), "to"), "page-steps")
    way = write_once(connections.select("item_id", "cursor").join(by_cursor, ["item_id", "cursor"])
                     .select("item_id", F.col("to").alias("page_id"), F.lit(0).cast("bigint").alias("place")), "page-way")
    step, known = 1, way.count()
    while True:
        further = (way.join(leap, (way["item_id"] == leap["item_id"]) & (way["page_id"] == leap["from"]))
                   .select(way["item_id"], F.col("to").alias("page_id"), (F.col("place") + step).alias("place")))
        # A page that is reached again keeps its first place.
        way = write_once(way.unionByName(further).groupBy("item_id", "page_id").agg(F.min("place").alias("place")), "page-way")
        if (now := way.count()) == known:
            break
        second = leap.select("item_id", F.col("from").alias("to"), F.col("to").alias("end"))
        leap = write_once(leap.join(second, ["item_id", "to"]).select("item_id", "from", F.col("end").alias("to")), "page-steps")
        step, known = 2 * step, now
    ends = (way.join(pages.where("not has_more").select("item_id", "page_id", "next_cursor"), ["item_id", "page_id"])
            .groupBy("item_id").agg(F.max_by("next_cursor", "place").alias("reached")))
    return connections.join(ends, "item_id", "left").select("item_id", F.coalesce("reached", "cursor").alias("cursor"))


def landing_report(files: DataFrame, connections: DataFrame) -> DataFrame:
    """Per connection: readable ``pages``, ``rejected`` files, entries
    ``added``, ``modified`` and ``removed``, the ``net`` of the changes as
    ledger amounts, and the ``cursor`` to resume from."""
    entries = F.concat("page.added", "page.modified")
    # Sums of exact decimals, so that they do not depend on the order of the rows.
    cents = F.transform(entries, lambda e: F.coalesce(F.bround(-e["amount"], 2).cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)")))
    net = F.aggregate(cents, F.lit(0).cast("decimal(28,2)"), lambda total, x: (total + x).cast("decimal(28,2)"))
    counts = files.groupBy("item_id").agg(
        F.count("page").alias("pages"), F.count_if(F.col("page").isNull()).alias("rejected"),
        *[F.sum(F.size(f"page.{kind}")).alias(kind) for kind in ("added", "modified", "removed")], F.sum(net).alias("net"))
    numbers = ["pages", "rejected", "added", "modified", "removed", "net"]
    pages = files.where("page is not null").select("page.*")
    return (connections.select("item_id").join(counts, "item_id", "left").join(resume_cursors(pages, connections), "item_id")
            .select("item_id", *[F.coalesce(c, F.lit(0)).cast("decimal(28,2)" if c == "net" else "bigint").alias(c) for c in numbers],
                    "cursor"))
