"""Metadata and plain-text records derived from web archive responses."""

from __future__ import annotations

import json
import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.html_blocks import page_blocks

_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
_LINK = re.compile(r"""<a\b[^>]*?[\s"'/]href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def split_response(block: str | None) -> tuple[str, dict[str, list[str]], str]:
    """Status line, headers and body of an HTTP response. A header may be
    repeated, so each has a list of values. A block without a header part is
    all body."""
    head, gap, body = (block or "").partition("\r\n\r\n")
    if not gap or not head.startswith("HTTP/"):
        return "", {}, block or ""
    status, *lines = head.split("\r\n")
    headers: dict[str, list[str]] = {}
    for name, _, value in (line.partition(":") for line in lines):
        headers.setdefault(name.strip(), []).append(value.strip())
    return status, headers, body


def describe(headers: dict | None, block: str | None) -> tuple[str, str]:
    """Metadata of a response as JSON, and its text with a line per block."""
    status, http, body = split_response(block)
    title = _TITLE.search(body)
    blocks = page_blocks(body)
    metadata = {
        "source": dict(sorted(dict(headers or {}).items())),
        "http": {"status": status, "headers": http},
        "html": {"title": " ".join(unescape(title[1]).split()) if title else None,
                 "links": [unescape("".join(link)) for link in _LINK.findall(body)]},
    }
    return json.dumps(metadata, ensure_ascii=False), "\n".join(b.text for b in blocks)


def derived_id(kind: str) -> Column:
    """Record id that is the same on every run: a UUID from the type and the
    id of the response."""
    digest = F.md5(F.concat(F.lit(f"{kind} "), F.coalesce("record_id", F.lit(""))))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has record_id, headers (the WARC headers as a map) and
    block (the HTTP response as text). Returns (record_id, type, refers_to,
    headers, block): ``refers_to`` is the response's id. The source's target
    URI, date and payload digest are carried into the new headers, all source
    headers into the metadata block, and each new block has its own digest
    and length. Null or empty blocks give records with an empty text; absent
    source headers are left out.
    """
    @F.pandas_udf("metadata string, text string")
    def described_by(headers: pd.Series, block: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([describe(h, b) for h, b in zip(headers, block)], columns=["metadata", "text"])

    described = responses.select("record_id", "headers", described_by("headers", "block").alias("d"))
    both = described.select("record_id", "headers", F.explode(F.array(
        F.struct(F.lit("metadata").alias("type"), derived_id("metadata").alias("id"),
                 F.lit("application/json").alias("mime"), F.col("d.metadata").alias("block")),
        F.struct(F.lit("conversion").alias("type"), derived_id("conversion").alias("id"),
                 F.lit("text/plain").alias("mime"), F.col("d.text").alias("block")))).alias("r"))
    carried = [(name, F.col("headers")[name])
               for name in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest")]
    own = [("WARC-Type", F.col("r.type")), ("WARC-Record-ID", F.col("r.id")), ("WARC-Refers-To", F.col("record_id")),
           *carried,
           ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("r.block"), 256))),
           ("Content-Type", F.col("r.mime")),
           ("Content-Length", F.octet_length("r.block").cast("string"))]
    headers = F.map_filter(F.create_map(*[x for name, value in own for x in (F.lit(name), value)]),
                           lambda _, value: value.isNotNull())
    return both.select(F.col("r.id").alias("record_id"), "r.type", F.col("record_id").alias("refers_to"),
                       headers.alias("headers"), "r.block")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` (headers, block) as gzipped WARC 1.1 files."""
    head = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n\r\n"), F.col("block"))
    # Two line ends close every record, so they can serve as the separator.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
