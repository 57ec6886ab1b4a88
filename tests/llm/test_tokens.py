"""Token encoding and alignment against the tokenizer libraries and plain search."""

import os
import random
from collections import Counter
from functools import lru_cache

import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import alignment, pieces

BYTE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, row string, pairs string"
# Made-up fragments: runs of spaces, letters outside the vocabulary, and texts that look like special tokens.
PARTS = [*"  eeantio.,()\n\t0129 ▁éñ漢字ゼ😀́'\"=_-/<>s\0", "the", "<s>", "<0x0A>", "</s>", "<|endoftext|>", "ing", "'s", " " * 17]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ["", *["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(1500)], "x" * 30_000, " " * 30_000 + "x", "word " * 9_000]


def test_encoding_equals_the_library(texts):
    model = pieces.piece_model(pieces.default_model())
    assert [list(model.encode(t)) for t in texts] == model.model.encode(texts, num_threads=1)


def test_decoding_equals_the_library():
    model, rng = pieces.piece_model(pieces.default_model()), random.Random(5)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(3, 259), rng.randrange(3, 259), 259, 260]) for _ in range(rng.randint(0, 12))]
        assert model.decode(ids) == model.model.decode(ids)


def test_encoding_does_not_depend_on_what_is_remembered(texts, monkeypatch):
    expected = [list(pieces.piece_model(pieces.default_model()).encode(t)) for t in texts[:300]]
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    small = pieces.PieceModel(pieces.default_model())
    assert [list(small.encode(t)) for t in texts[:300]] == expected


@lru_cache
def byte_tokenizer():
    tokenizer = Tokenizer.from_file(BYTE_MODEL)
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokens_of(text):
    """Ids and byte ranges by both libraries; none if the bytes differ."""
    model, tokenizer = pieces.piece_model(pieces.default_model()), byte_tokenizer()
    sizes = alignment.byte_level_model(BYTE_MODEL)[1]
    out = []
    for ids, length in ((tokenizer.encode(f" {text}", add_special_tokens=False).ids, lambda i: int(sizes[i])),
                        (model.model.encode(text), lambda i: len(model.surface[i]))):
        at, ranges = 0, []
        for i in ids:
            ranges.append((i, at, at + length(i)))
            at += length(i)
        out.append(ranges)
    same = b"".join(model.surface[i] for i, *_ in out[1]) == f" {text}".encode()
    return out if text and same else ([], [])


def test_alignment_equals_plain_search(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts[:150])] + [(900, None), (901, None), (7, texts[7]), (None, "the end")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    links, expected = {}, {}
    for key, text in rows:
        a, b = tokens_of(text or "")
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[",".join(str(i) for i, _, end in side if start < end <= stop) for side in (a, b)] for start, stop in zip([0, *cuts], cuts)]
        links[key] = Counter((i, j) for i, s, e in a for j, u, v in b if s < v and u < e)
        expected[key] = [len(a), len(b), len(groups), links[key].total(), ";".join(map("|".join, groups))]
    total = links[7] + sum(links.values(), Counter())
    best = {}
    for (_, b), n in total.items():
        best[b] = max(n, best.get(b, 0))
    for key, of in links.items():
        expected[key] += [sum(n for p, n in of.items() if total[p] == best[p[1]]), sum(n * total[p] for p, n in of.items())]
    found = alignment.with_support(alignment.aligned(docs)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: list(r)[1:] for r in found} == expected


def test_token_tables_of_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "one"), (3, "one"), (None, " \n ")]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    got = sorted(((r["doc_id"] or 0, len(r["ids"]), r["decoded"]) for r in pieces.tokenise(docs).collect()))
    assert got == [(0, 4, " \n "), (1, 1, ""), (1, 1, ""), (2, 1, ""), (3, 2, "one"), (3, 2, "one")]
    assert pieces.tokenise(docs.limit(0)).count() == alignment.with_support(alignment.aligned(docs.limit(0))).count() == 0
