"""Removal of passages that already occurred elsewhere in the corpus.

Every line is cut into clauses, so that a passage is found wherever it stands
in a line. Clauses are normalised, hashed and compared over all documents, and
runs of repeated clauses that are long enough to be a passage are removed.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.storage import materialise

# Where a unit ends: after a line break, and after a punctuation mark before white space.
UNIT_END = r"(?<=\n)|(?<=[.!?\u2026,;:])(?=[\x20\x09-\x0D])"
# Consecutive repeated units are a passage if they have this many words in
# all. Shorter ones (headings, sign-offs, common phrases) recur in unrelated
# documents.
MIN_WORDS = 30


def occurrences(docs: DataFrame) -> DataFrame:
    """One row per unit that has a word: the row it is in (doc_id and text
    hash), its position, and a 128-bit digest of its normalised form
    (lower case, each run of white space one space, ends trimmed)."""
    unit = F.trim(F.regexp_replace(F.lower("part"), r"[\x20\x09-\x0D]+", " "))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", UNIT_END, -1)).alias("unit_no", "part"))
            .withColumn("unit", unit).where("unit <> ''")
            .select("doc_id", "text_hash", "unit_no",
                    F.xxhash64(F.lit(1), "unit").alias("digest_1"), F.xxhash64(F.lit(2), "unit").alias("digest_2")))


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, units): per document the sorted numbers of its
    units whose first occurrence is somewhere else. Occurrences rank by
    doc_id (null last), then text, then position."""
    units = materialise(occurrences(docs), "unit-digests")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "unit_no")
    # Written apart from the units, so that the join can split a unit that very many documents share.
    first = materialise(units.groupBy("digest_1", "digest_2").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "unit-first")
    later = units.join(first, ["digest_1", "digest_2"]).where(~rank.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("unit_no")).alias("units"))


def cut(text: str | None, repeated, min_words: int) -> tuple[str | None, list[dict]]:
    """``text`` without the runs of units numbered in ``repeated`` that have
    ``min_words`` words or more, and the [start, end) offsets, in code points
    of the original, of what remains. Units without a word neither end a run
    nor leave with it."""
    if text is None:
        return None, []
    if repeated is None:
        return text, [{"start": 0, "end": len(text)}]
    units = re.split(UNIT_END, text)
    marked, removed, run, words = {int(i) for i in repeated}, set(), [], 0
    for i, unit in enumerate([*units, "end"]):
        if i in marked:
            run.append(i)
            words += len(unit.split())
        elif i == len(units) or unit.strip():
            if words >= min_words:
                removed.update(run)
            run, words = [], 0
    spans, at = [], 0
    for i, unit in enumerate(units):
        if i not in removed:
            if spans and spans[-1]["end"] == at:
                spans[-1]["end"] = at + len(unit)
            else:
                spans.append({"start": at, "end": at + len(unit)})
        at += len(unit)
    return "".join(text[s["start"]:s["end"]] for s in spans), spans


def _with_marks(docs: DataFrame) -> DataFrame:
    """``docs`` with the numbers of its repeated units, as struct columns
    ``doc`` and ``marks`` so that no name can clash."""
    marks = repeated_units(docs).select(F.struct("doc_id", "text_hash", "units").alias("marks"))
    rows = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("marks.doc_id"))
            & (F.xxhash64("doc.text") == F.col("marks.text_hash")))
    return rows.join(marks, same, "left")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Texts without passages that occurred earlier in the corpus.

    Returns (doc_id, text, spans, n_removed) for every row of ``docs``:
    ``spans`` are the [start, end) offsets of the remaining pieces in the
    original text and ``n_removed`` the number of characters taken out. The
    earliest occurrence of every unit stays, and so do repeated units in runs
    of fewer than ``min_words`` words. Null texts stay null with no spans; rows that are equal in doc_id and text count as one document.
    """
    @F.pandas_udf("text string, spans array<struct<start: long, end: long>>, n_removed long")
    def rewrite(text: pd.Series, units: pd.Series) -> pd.DataFrame:
        rows = [cut(t, r, min_words) for t, r in zip(text, units)]
        return pd.DataFrame({"text": [t for t, _ in rows], "spans": [s for _, s in rows],
                             "n_removed": [len(old or "") - len(new or "") for old, (new, _) in zip(text, rows)]})

    return (_with_marks(docs.select("doc_id", "text"))
            .select("doc.doc_id", rewrite("doc.text", "marks.units").alias("cut")).select("doc_id", "cut.*"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the same columns and shortened texts. Documents of which
    no word is left are dropped; those that had none before stay."""
    @F.pandas_udf("string")
    def rewrite(text: pd.Series, units: pd.Series) -> pd.Series:
        return pd.Series([cut(t, r, min_words)[0] for t, r in zip(text, units)], dtype=object)

    short = _with_marks(docs).withColumn("short", rewrite("doc.text", "marks.units"))
    left = F.col("marks").isNull() | F.col("short").rlike(r"[^\x20\x09-\x0D]")
    return short.where(left).select(*[F.col("short").alias("text") if c == "text" else F.col("doc")[c].alias(c)
                                      for c in docs.columns])
