"""Mixing of sources to target weights with a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.storage import materialise
from ledgerspark.operators.ordering import global_row_number

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17
# The documents of a source are dealt to this many slots; those of one slot
# take part of the last, incomplete repetition with a part of their words.
SLOTS = 1024

_WORDS = r"[^\x20\x09-\x0D]+"


def _size(docs: DataFrame) -> Column:
    return F.coalesce(F.regexp_count(docs["text"], F.lit(_WORDS)), F.lit(0)).cast("long")


def _slot(docs: DataFrame, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(SLOTS)).cast("int")


def source_targets(sources: DataFrame, weights=WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size).

    In code point order of their names, null last, the sources get
    ``weights`` in turn and share the sum of all sizes by weight. Sources
    above ``max_epochs`` times their size are held there, and what they
    cannot take goes to the others by weight, until none is above.
    """
    numbered = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = materialise(numbered.select("source", "source_size", turn.alias("weight"),
                                        (F.col("source_size") * F.lit(float(max_epochs))).alias("most")), "mix-sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    # A source is held once the level (words per unit of weight) passes most / weight.
    level, held = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        r = table.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("most"))),
                      F.sum(F.when(~full, F.col("weight")))).first()
        if r[0] == held or not r[2]:
            return table.select("source", "source_size",
                                F.least("most", F.col("weight") * F.lit(level)).alias("target"))
        held, level = r[0], (total - (r[1] or 0.0)) / r[2]


def _plan(rows: DataFrame, weights, max_epochs: float) -> DataFrame:
    """Per source and slot: full repetitions and the share of one more."""
    slots = materialise(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")), "mix-slots")
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, max_epochs)
    named = targets.withColumnRenamed("source", "name")
    before = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot")) - F.col("slot_size")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = (F.col("target") - F.floor(rate) * F.col("source_size") - F.col("before")) / F.col("slot_size")
    part = F.when(F.col("slot_size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), rest))).otherwise(0.0)
    plan = (slots.withColumn("before", before).join(named, slots["source"].eqNullSafe(named["name"]))
            .select(F.col("source").alias("of_source"), F.col("slot").alias("of_slot"), "source_size", "target",
                    F.floor(rate).alias("epochs"), part.alias("part")))
    return materialise(plan, "mix-plan")


def mix(docs: DataFrame, weights=WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix takes every document.

    Returns (doc_id, source, size, source_size, target, taken) per row of
    ``docs``; ``taken`` counts words, repeated ones each time. A source whose
    target is r times its size repeats every document floor(r) times; a
    seeded choice of its documents is taken once more, the last of them in
    part, until the target is met. Texts that are null or have no word have
    size 0 and add nothing. Reruns give the same result however the rows are
    partitioned.
    """
    rows = materialise(docs.select("doc_id", "source", _size(docs).alias("size"), _slot(docs, seed).alias("slot")),
                       "mix-sizes")
    plan = _plan(rows, weights, max_epochs)
    taken = F.col("epochs") * F.col("size") + F.round(F.col("part") * F.col("size"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["of_source"]) & (rows["slot"] == plan["of_slot"]))
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, weights=WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: one row (doc_id, source, repetition, text) for every
    time a document is taken. A document taken in part gives its first words,
    white space kept. Documents that the mix leaves out, and those without a
    word, have no row."""
    rows = docs.select("doc_id", "source", "text", _size(docs).alias("size"), _slot(docs, seed).alias("slot"))
    plan = _plan(materialise(rows.drop("text"), "mix-sizes"), weights, max_epochs)
    words = F.round(F.col("part") * F.col("size")).cast("int")
    copies = F.col("epochs") + F.when(F.col("words") > 0, 1).otherwise(0)
    # Splitting where a word ends keeps the white space before every word.
    start = F.array_join(F.slice(F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, F.col("words")), "")
    partial = (F.col("repetition") > F.col("epochs")) & (F.col("words") < F.col("size"))
    return (rows.join(plan, rows["source"].eqNullSafe(plan["of_source"]) & (rows["slot"] == plan["of_slot"]))
            .where("size > 0").withColumn("words", words).where(copies > 0)
            .select("*", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("repetition"))
            .select("doc_id", "source", "repetition", F.when(partial, start).otherwise(F.col("text")).alias("text")))
