"""Web page operators on small pages built here."""

import glob
import gzip
import json

import pytest

from ledgerspark.llm.html_blocks import page_blocks
from ledgerspark.llm.main_text import best_container, extract_main_text, main_text
from ledgerspark.llm.warc import derive_records, describe, write_warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="post-{n}"><h1>Head &amp; line</h1>
<p>First   part<br>goes on &eacute; here with enough words to count.<p>Second <b>bold</b> part follows after it.</div>
<div class="cookie-notice">We use cookies</div><section id="comments"><p>Reader comment of some length here</p></section>
<aside>More</aside><form><p>Search</p></form><footer>&copy; us</footer></body></html>"""
TEXT = "Head & line\n\nFirst part goes on é here with enough words to count.\n\nSecond bold part follows after it."


def test_main_text(spark):
    rows = [(i, "http://a.example/x", PAGE.replace("{n}", str(i))) for i in range(3)]
    rows += [(10, "http://a.example/y", None), (11, None, ""), (12, "no url", "<p>Only text"), (13, "http://b.example", "<di")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, paths string")
    found = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["text"] == TEXT and found[i]["n_chars"] == len(TEXT) for i in range(3))
    assert [found[i]["text"] for i in (10, 11, 12, 13)] == ["", "", "Only text", ""]
    assert extract_main_text(pages.limit(0)).count() == 0


PROSE = "Enough words in this part to count as prose of the page, again and again."


@pytest.mark.parametrize("page, expected", [
    (f'<body class="right-sidebar"><div><p>{PROSE}</div></body>', [PROSE]),
    (f'<div id="search-results-page"><p>{PROSE}<p>More</div>', [PROSE, "More"]),
    (f'<article class="post comments-open"><p>{PROSE}</article><article class="comment"><p>Nice</article>', [PROSE]),
    (f'<article><h1><a href="/a">A linked title</a></h1><div class="text"><p>{PROSE}</div>'
     '<ul><li><a href="/s">A linked source</a></ul></article><div><a href="/x">Elsewhere</a></div>',
     ["A linked title", PROSE, "A linked source"]),
    (f'<div class="post"><p>Short post</div><div id="comments"><p>{PROSE}<p>{PROSE}</div>', ["Short post"]),
    (f'<div class="ad"><div class="x"><p>Buy</div></div><div><p>{PROSE}</div>', [PROSE]),
])
def test_names_of_containers(page, expected):
    assert main_text(page, None) == "\n\n".join(expected)


def test_paths_of_a_host():
    page = f'<body><p>Tagline</p><article><div class="intro">Intro</div><div class="text">{PROSE}</div></article></body>'
    assert main_text(page, [best_container(page_blocks(page))]) == f"Intro\n\n{PROSE}"
    assert main_text(page, ["body/article/div.intro", "body/article/div.text", "body"]) == PROSE
    assert main_text(page, ["body/article", "body"]) == f"Intro\n\n{PROSE}"


def test_metadata_keeps_repeated_headers_and_decodes_links():
    head = "HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"
    body = "<title>Q &amp; A</title><a href=/x?a=1&amp;b=2>x</a><a class='c' href='/y'>y</a><a data-href='/no'>z</a>"
    found = json.loads(describe({"B": "2", "A": None}, head + body)[0])
    assert found["http"]["headers"] == {"Set-Cookie": ["a=1", "b=2"]}
    assert found["html"] == {"title": "Q & A", "links": ["/x?a=1&b=2", "/y"]}
    assert found["source"] == {"A": None, "B": "2"}


def test_derived_records_of_an_empty_table(spark):
    schema = "record_id string, headers map<string,string>, block string, type string, text string"
    assert derive_records(spark.createDataFrame([], schema)).count() == 0
    row = spark.createDataFrame([("<urn:1>", {}, "plain", "clashing", "names")], schema)
    assert sorted(r["type"] for r in derive_records(row).collect()) == ["conversion", "metadata"]


def test_derived_records_round_trip(spark, tmp_path):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{PAGE}"
    source = {"WARC-Target-URI": "http://a.example/x", "WARC-Payload-Digest": "sha1:ABC"}
    responses = spark.createDataFrame([("<urn:1>", source, block), ("<urn:2>", None, None)],
                                      "record_id string, headers map<string,string>, block string")
    records = derive_records(responses)
    rows = {r["record_id"]: r for r in records.collect()}
    assert len(rows) == 4 and sorted(r["refers_to"] for r in rows.values()) == ["<urn:1>"] * 2 + ["<urn:2>"] * 2
    write_warc(records, f"{tmp_path}/out")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_path}/out/part-*"))
    seen = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        row = rows[headers["WARC-Record-ID"]]
        assert version == "WARC/1.1" and headers == row["headers"] and rest[:size].decode() == row["block"]
        assert rest[size:size + 4] == b"\r\n\r\n"
        if row["refers_to"] == "<urn:1>":
            assert headers["WARC-Payload-Digest"] == "sha1:ABC" and headers["WARC-Refers-To"] == "<urn:1>"
        data, seen = rest[size + 4:], seen + 1
    assert seen == 4
