"""Quality rules on repetition inside a document."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest share of a document's word characters that may lie in n-grams found
# more than once, by n. Longer repeats are tolerated less.
MAX_COVERAGE = {5: 0.18, 7: 0.14, 10: 0.10}
# Largest share of word characters in lines equal to an earlier line.
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, repeat_shares array<double>, line_share double")


def repeated_words(ids: np.ndarray, lengths) -> dict[int, np.ndarray]:
    """For every n of ``lengths``, which words lie in an n-gram that occurs
    twice or more. ``ids`` numbers the words; a rolling polynomial hash is
    extended word by word, so each length reuses the one before."""
    values = (ids.astype(np.uint64) + np.uint64(1)) * _BASE
    values ^= values >> np.uint64(29)
    out, rolling = {}, values
    for n in range(1, max(lengths) + 1):
        if n > 1:
            rolling = rolling[:-1] * _BASE + values[n - 1:]
        if n in lengths:
            covered = np.zeros(len(ids) + 1, dtype=np.int64)
            if len(ids) >= n:
                order = np.argsort(rolling)
                equal = rolling[order[1:]] == rolling[order[:-1]]
                found = order[np.r_[False, equal] | np.r_[equal, False]]
                covered[found] += 1
                covered[found + n] -= 1
            out[n] = np.cumsum(covered)[:-1] > 0
    return out


def measure(text: str | None) -> tuple:
    """The fields of ``repetition`` for one text."""
    text = text or ""
    words = _WORD.findall(text)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    chars = int(lengths.sum())
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    covered = repeated_words(ids, MAX_COVERAGE)
    shares = [float(lengths[covered[n]].sum()) / chars if chars else 0.0 for n in MAX_COVERAGE]

    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, _WORD.findall(line)))
        elif _WORD.search(line):
            seen.add(line)
    line_share = dup_chars / chars if chars else 0.0

    repeats = int(covered[5].sum())
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    kept = (not failed and line_share <= MAX_LINE_COVERAGE
            and all(s <= most for s, most in zip(shares, MAX_COVERAGE.values())))
    return (len(words), chars, sum(map(text.count, _SYMBOLS)), dup_lines, repeats, failed, kept, shares, line_share)


def repetition(docs: DataFrame) -> DataFrame:
    """Repetition measures and verdict of every document.

    Returns per row of ``docs``: doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words (words in five-word windows found twice or more),
    base_failed (too short or too many repeated words), kept, repeat_shares
    (share of word characters in repeated n-grams, for 5, 7 and 10 words) and
    line_share (share in repeated lines). A document is kept if it passes the
    base rule and no share is above its limit. Null and empty texts have no
    words and fail.
    """
    @F.pandas_udf(_FIELDS)
    def measures(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in text], columns=[f.split()[0] for f in _FIELDS.split(", ")])

    return docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
