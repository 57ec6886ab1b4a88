"""Training documents that contain passages of an evaluation benchmark.

Passages are found by spaced seeds: hashes over a stretch of words in which
fixed positions are ignored, so a replaced word does not hide a passage.
Every hit is verified word by word along its alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.storage import materialise
from ledgerspark.session import broadcast_if_small

# Offsets of the five words that each seed looks at. However a fifth of the
# words of a stretch of 8 to 25 is replaced, one seed fits between them
# somewhere, so every passage that the verification accepts has a hit.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 6, 7))
# Items with fewer words than this have no room for seeds and must occur word for word.
SEEDED_WORDS = 8
# A document is contaminated if this share of a stretch of benchmark words
# (WINDOW of them, or the whole item if it is shorter) stands in it in place.
MIN_OVERLAP = 0.8
WINDOW = 25
# Benchmark seeds have a fixed width of 40 bytes; up to this many are copied
# to every executor, more are joined by shuffling.
BROADCAST_SEEDS = 2_000_000


def tokens(text: str) -> Column:
    """Letters and digits of column ``text`` in lower case, word by word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _seed_hashes(texts: DataFrame) -> DataFrame:
    """``texts`` with (at, seed) in place of ``words``: every seed at every
    position where it fits."""
    # Words are hashed once, and all seeds share one short expression: code for each would grow too long to be compiled.
    hashed = texts.where(F.size("words") > 0).withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    offsets = [F.get(F.array(*[F.lit(o) for o in column]), F.col("kind")) for column in zip(*SEEDS)]
    return (hashed.select("*", F.explode(F.sequence(F.lit(0), len(SEEDS) * F.size("words") - 1)).alias("i"))
            .withColumns({"at": F.expr(f"i div {len(SEEDS)}").cast("int"), "kind": F.col("i") % len(SEEDS)})
            .where(F.col("at") + offsets[-1] < F.size("words"))
            .withColumn("seed", F.xxhash64("kind", *[F.get("words", F.col("at") + o) for o in offsets]))
            .drop("words", "i", "kind"))


def verbatim(docs: DataFrame, short: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item, overlap): the items of ``short`` (item,
    words), each below SEEDED_WORDS long, that occur whole in documents."""
    lengths = [r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect()]
    phrase = F.concat_ws(" ", F.slice("words", F.col("at") + 1, F.col("n")))
    probes = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), tokens("text").alias("words"))
              .where(F.size("words") > 0)
              .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
              .select("*", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("n"))
              .where(F.col("at") + F.col("n") <= F.size("words"))
              .select("doc_id", "text_hash", phrase.alias("phrase")))
    phrases = short.select("item", F.concat_ws(" ", "words").alias("phrase"))
    return (probes.join(broadcast_if_small(phrases, BROADCAST_SEEDS), "phrase")
            .select("doc_id", "text_hash", "item", F.lit(1.0).alias("overlap")).distinct())


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item, overlap): benchmark items found in
    documents, with the largest share of a stretch that matches in place.
    ``item`` is a hash of the item's words, so items need no id."""
    words = materialise(benchmark.select(tokens("text").alias("words")).where(F.size("words") > 0).distinct()
                        .select(F.xxhash64("words").alias("item"), "words"), "benchmark-words")
    short = words.where(F.size("words") < SEEDED_WORDS)
    found = similar(docs, words.where(F.size("words") >= SEEDED_WORDS))
    return found if short.isEmpty() else found.unionByName(verbatim(docs, short))


def similar(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item, overlap) for ``items`` (item, words) long
    enough for seeds, some words of which may be replaced."""
    # A seed that repeats inside an item counts where it first occurs.
    seeds = _seed_hashes(items).groupBy("item", "seed").agg(F.min("at").alias("item_at"))
    probes = _seed_hashes(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), tokens("text").alias("words")))
    # A hit tells by how many words item and document are shifted, and which WINDOW of the item it starts in.
    place = F.struct((F.col("at") - F.col("item_at")).alias("shift"), F.floor(F.col("item_at") / WINDOW).cast("int").alias("part"))
    hits = materialise(probes.join(broadcast_if_small(seeds, BROADCAST_SEEDS), "seed")
                       .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "item")
                       .agg(F.collect_set(place).alias("places")), "benchmark-hits")

    def matches(hit: Column) -> Column:
        """Which item words, from one WINDOW before the hit's to one after, stand in place in the document."""
        first = F.greatest((hit["part"] - 1) * WINDOW, F.lit(0))
        return F.transform(F.slice("item_words", first + 1, F.lit(3 * WINDOW)), lambda w, i: F.coalesce(
            F.get("words", hit["shift"] + first + i) == w, F.lit(False)).cast("int"))

    window = F.least(F.col("item_size"), F.lit(WINDOW))
    stretches = F.transform(F.sequence(F.lit(1), F.size("same") - window + 1),
                            lambda i: F.aggregate(F.slice("same", i, window), F.lit(0), lambda a, x: a + x))
    rows = docs.select("doc_id", "text")
    found = rows.join(hits, rows["doc_id"].eqNullSafe(hits["of_doc"]) & (F.xxhash64(rows["text"]) == hits["of_text"]))
    return (found.select("doc_id", "of_text", "item", "places", tokens("text").alias("words"))
            .join(items.withColumnRenamed("words", "item_words"), "item")
            .select("doc_id", F.col("of_text").alias("text_hash"), "item", F.size("item_words").alias("item_size"),
                    F.explode(F.transform("places", matches)).alias("same"))
            .select("doc_id", "text_hash", "item", (F.array_max(stretches) / window).alias("overlap"))
            .groupBy("doc_id", "text_hash", "item").agg(F.max("overlap").alias("overlap"))
            .where(F.col("overlap") >= MIN_OVERLAP))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: (doc_id, contaminated, items, overlap).

    ``items`` counts the benchmark items found in the document and
    ``overlap`` is the best match among them (0 if none). Letter case,
    punctuation and line breaks do not matter. Items shorter than eight words
    match only word for word; those without a word never do. Equal items count
    once, whatever their ids. Null and empty texts are clean. Repeated rows are
    judged one by one, and other columns are not looked at.
    """
    found = (overlaps(docs, benchmark).groupBy("doc_id", "text_hash")
             .agg(F.count("*").alias("items"), F.max("overlap").alias("overlap"))
             .withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"}))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["of_doc"]) & (rows["text_hash"] == found["of_text"]), "left")
            .select("doc_id", F.col("items").isNotNull().alias("contaminated"),
                    F.coalesce("items", F.lit(0)).alias("items"), F.coalesce("overlap", F.lit(0.0)).alias("overlap")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage."""
    found = overlaps(docs, benchmark).select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
    return docs.join(found.distinct(), docs["doc_id"].eqNullSafe(F.col("of_doc"))
                     & (F.xxhash64(docs["text"]) == F.col("of_text")), "left_anti")
