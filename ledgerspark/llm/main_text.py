"""Main text of web pages by a consensus of the pages of each host."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.html_blocks import Block, page_blocks
from ledgerspark.llm.storage import materialise

# A path counts for its host if at least this share of the host's pages votes for it.
MIN_VOTES = 0.2


def host(url: str) -> Column:
    """Host name of a URL column in lower case, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def worth(block: Block) -> float:
    """Length of prose in a block; negative for lists of links."""
    prose = len(block.text) - 2 * min(block.linked, len(block.text))
    return 0.0 if block.aside else prose


def best_container(blocks: list[Block]) -> str:
    """Path of the container with the most prose, the innermost of equals;
    empty if the page has no text. An article element around it, or one that
    has more than half of that prose, stands for it."""
    scores: dict[str, float] = defaultdict(float)
    for b in blocks:
        parts = b.path.split("/")
        for depth in range(1, len(parts) + 1):
            scores["/".join(parts[:depth])] += worth(b)
    best = max(scores, key=lambda p: (scores[p], p.count("/"), p)) if scores else ""
    parts = best.split("/")
    for i, part in enumerate(parts):
        if part.split(".")[0] == "article":
            # Linked titles and lists of sources belong to the article that they stand in.
            return "/".join(parts[:i + 1])
    articles = [p for p in scores if p.rpartition("/")[2].split(".")[0] == "article" and scores[p] > scores[best] / 2]
    return max(articles, key=lambda p: (scores[p], -p.count("/"), p)) if articles else best


def inside(blocks: list[Block], path: str) -> list[Block]:
    """The blocks of a container without the parts beside the article."""
    return [b for b in blocks if not b.aside and f"{b.path}/".startswith(f"{path}/")]


def main_text(html: str | None, paths) -> str:
    """Blocks inside the one of ``paths`` with the most prose on the page,
    else inside the page's own best container; two line feeds between blocks.

    ``paths`` begin with the one of most votes. A container around one with
    more votes does not compete with it: it would win by what the vote left out.
    """
    blocks = page_blocks(html)
    read: dict[str, list[Block]] = {}
    for path in paths if paths is not None else []:
        if not any(p.startswith(f"{path}/") for p in read) and (found := inside(blocks, path)):
            read[path] = found
    best = (max(read.values(), key=lambda found: sum(b.prose for b in found)) if read
            else inside(blocks, best_container(blocks)) or [b for b in blocks if not b.aside])
    return "\n\n".join(b.text for b in best)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): the container paths that hold the text on a host's
    pages, those with the most votes first."""
    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return pd.Series([best_container(page_blocks(h)) for h in html], dtype=object)

    votes = (pages.select(host("url").alias("host"), vote("html").alias("path")).where("path <> ''")
             .groupBy("host", "path").agg(F.count("*").alias("votes")))
    totals = votes.groupBy("host").agg(F.sum("votes").alias("pages"))
    return (votes.join(totals, "host").where(F.col("votes") >= MIN_VOTES * F.col("pages"))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path"))).alias("ranked"))
            .select("host", F.col("ranked.path").alias("paths")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Returns (page_id, url, text, n_chars) per row of ``pages`` (page_id, url,
    html). Each page votes for the container that holds most of its prose;
    the paths that win on a host are then read on all its pages. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Null or empty html, and pages without text, give
    an empty text; pages without a host share their votes.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, paths)], dtype=object)

    winners = materialise(host_paths(pages), "host-paths").withColumnRenamed("host", "of_host")
    rows = pages.select("page_id", "url", "html")
    return (rows.join(winners, host("url") == winners["of_host"], "left")
            .select("page_id", "url", extract("html", "paths").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
