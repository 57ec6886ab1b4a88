"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens meet wherever two token
ends have the same offset. The shorter list of ends is looked up in the longer
one by galloping search; common ends cut the tokens into groups, and the ranks
of neighbouring ends say which tokens overlap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ledgerspark.llm.pieces import default_model, piece_model
from ledgerspark.llm.storage import materialise
from ledgerspark.session import broadcast_if_small

# How byte-level models split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are aligned together until they hold this many characters.
BATCH_CHARS = 1_000_000
# Pair counts have a fixed width of 24 bytes; up to this many are copied to
# every executor, more are joined by shuffling.
BROADCAST_PAIRS = 1_000_000

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<struct<a: int, b: int, n: int>>")


@lru_cache(maxsize=2)
def byte_level_model(model_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level model of a JSON file and the length of each token in
    bytes. Special tokens are left out: their strings are plain text."""
    with open(model_file, encoding="utf-8") as f:
        model = json.load(f)
    # The file writes bytes as letters: printable Latin-1 as itself, the others from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max(ranks.values()) + 1, dtype="int64")
    for token, i in ranks.items():
        sizes[i] = len(token)
    return tiktoken.Encoding(model_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def gallop(values: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``values`` the number of smaller entries in the sorted
    ``ends``: steps that double lead away from ``start`` until they enclose
    the place, then halving finds it."""
    low, high = start.copy(), start.copy()
    todo, step = np.arange(len(values)), 1
    while len(todo):
        at, value = low[todo], values[todo]
        above = (at > 0) & (ends[at - 1] >= value)
        low[todo[above]] = np.maximum(at[above] - step, 0)
        at = high[todo]
        below = (at < len(ends)) & (ends[np.minimum(at, len(ends) - 1)] < value)
        high[todo[below]] = np.minimum(at[below] + step, len(ends))
        todo, step = todo[above | below], 2 * step
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        less = ends[middle] < values[todo]
        low[todo[less]] = middle[less] + 1
        high[todo[~less]] = middle[~less]
        todo = todo[low[todo] < high[todo]]
    return low


def match(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the shorter list of ends: its first and last
    overlapping token of the longer list, and whether both end there."""
    last = gallop(short, long, start)
    common = long[last] == short
    first = np.concatenate([[0], (last + common)[:-1]])
    return first, last, common


@lru_cache(maxsize=3)
def _written(n: int, end: str) -> np.ndarray:
    """The ids below ``n`` in decimal digits, each followed by ``end``."""
    return np.char.add(np.arange(n).astype("S"), end.encode()).astype(f"S{len(str(n)) + 1}")


def align(texts: list[str | None], model_a: str, model_b: str) -> dict[str, list | np.ndarray]:
    """The columns of ALIGNED for some texts."""
    encoding, sizes = byte_level_model(model_a)
    pieces = piece_model(model_b)
    rows, ids_a, ids_b = [], [], []
    for row, text in enumerate(texts):
        if text:
            b = pieces.encode(text)
            if b"".join(map(pieces.surface.__getitem__, b)) == b" " + text.encode():
                rows.append(row)
                ids_a.append(np.array(encoding.encode_ordinary(" " + text), dtype="int64"))
                ids_b.append(np.frombuffer(b, dtype="int32").astype("int64"))
    out = {name: np.zeros(len(texts), dtype="int64") for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
    out |= {"groups": [""] * len(texts), "a": [], "b": [], "n": []}
    if not rows:
        return out
    n_a, n_b = np.array([*map(len, ids_a)]), np.array([*map(len, ids_b)])
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    # Offsets run on from text to text, and the last tokens of a text end together, so nothing overlaps across texts.
    ends_a, ends_b = sizes[a].cumsum(), pieces.sizes[b].cumsum()
    text_a, text_b = np.repeat(np.arange(len(rows)), n_a), np.repeat(np.arange(len(rows)), n_b)

    def guess(text: np.ndarray, n: np.ndarray, n_other: np.ndarray) -> np.ndarray:
        """The proportional place in the other list."""
        inside = np.arange(len(text)) - (n.cumsum() - n)[text]
        return (n_other.cumsum() - n_other)[text] + inside * n_other[text] // n[text]

    if len(a) <= len(b):
        first, last, common = match(ends_a, ends_b, guess(text_a, n_a, n_b))
        last_a, last_b = common, np.zeros(len(b), dtype=bool)
        last_b[last[common]] = True
    else:
        first, last, common = match(ends_b, ends_a, guess(text_b, n_b, n_a))
        last_b, last_a = common, np.zeros(len(a), dtype=bool)
        last_a[last[common]] = True
    links = last - first + 1
    short = np.repeat(np.arange(len(links)), links)
    long = np.arange(len(short)) - np.repeat(links.cumsum() - links - first, links)
    link_a, link_b = (short, long) if len(a) <= len(b) else (long, short)

    # Pairs of ids within each text, with their number of links.
    width = len(pieces.surface)
    keys, links_of = np.unique((text_a[link_a] * len(sizes) + a[link_a]) * width + b[link_b], return_counts=True)
    out["a"], out["b"], out["n"] = keys // width % len(sizes), keys % width, links_of

    # Tokens in the order of their groups, those of the first tokenizer first.
    group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    n = max(len(sizes), width)
    written = np.empty(len(a) + len(b), dtype=_written(n, ",").dtype)
    written[np.arange(len(a)) + (size_b.cumsum() - size_b)[group_a]] = np.where(
        last_a, _written(n, "|")[a], _written(n, ",")[a])
    written[np.arange(len(b)) + size_a.cumsum()[group_b]] = np.where(
        last_b, _written(n, ";")[b], _written(n, ",")[b])
    stop = (n_a + n_b).cumsum()
    for row, start, end in zip(rows, stop - n_a - n_b, stop):
        out["groups"][row] = written[start:end].tobytes().translate(None, b"\0")[:-1].decode()

    out["n_a"][rows], out["n_b"][rows] = n_a, n_b
    out["n_groups"][rows] = np.bincount(text_a[last_a], minlength=len(rows))
    out["n_links"][rows] = np.bincount(text_a[link_a], minlength=len(rows))
    out["n_pairs"][rows] = np.bincount(keys // (width * len(sizes)), minlength=len(rows))
    return out


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Stretches of rows of about BATCH_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_py() or "")
        if size >= BATCH_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    yield slice(start, len(texts))


def aligned(docs: DataFrame, model_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs) for every row of ``docs``.

    A space and the text are encoded by the byte-level model ``model_a`` and
    the SentencePiece model ``model_b``. ``groups`` lists the ids between
    common token ends, as ``a1,a2|b1;a3|b2,b3``; ``pairs`` counts, for each
    pair of ids, the token pairs that share a byte. Null and empty texts, and
    texts that the tokens do not give back byte by byte, have no tokens:
    zeros, no groups and no pairs. Repeated rows each give a row; other
    columns are not looked at.
    """
    model_a = model_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model_b = model_b or default_model()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch["text"]):
                piece = batch.slice(part.start, part.stop - part.start)
                found = align(piece["text"].to_pylist(), model_a, model_b)
                pairs = pa.StructArray.from_arrays([pa.array(found[name], pa.int32()) for name in "abn"], list("abn"))
                offsets = pa.array(np.concatenate([[0], found["n_pairs"].cumsum()]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], *[pa.array(found[name]) for name in ("n_a", "n_b", "n_groups", "n_links")],
                     pa.array(found["groups"], pa.string()), pa.ListArray.from_arrays(offsets, pairs)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *_parse_datatype_string(ALIGNED)])
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(a, b, count, best) from rows (a, b, n): how many links a pair of ids
    has in all texts, and whether no other pair of that ``b`` has more."""
    counts = materialise(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def with_support(rows: DataFrame) -> DataFrame:
    """``rows`` of ``aligned`` without ``pairs``, but with (n_best, count_sum).

    ``n_best`` is the number of a text's links whose pair is the most frequent
    one of its ``b`` in all texts (ties included), ``count_sum`` the sum of
    the pair counts over its links; 0 for texts without tokens.
    """
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    pairs = rows.select("row", F.inline("pairs"))
    counts = materialise(pair_counts(pairs), "pair-support")
    support = (pairs.join(broadcast_if_small(counts, BROADCAST_PAIRS), ["a", "b"]).groupBy("row")
               .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return (rows.drop("pairs").join(support, "row", "left").drop("row")
            .na.fill(0, ["n_best", "count_sum"]))
