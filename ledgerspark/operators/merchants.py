"""Merchant resolution: one merchant for all spellings of its name.

Statements write one merchant in many ways: behind the name of a payment
service, with the town of the branch, with the last word cut off, or with a
typing error. All steps work on the distinct names and find each other by
equality joins, so their cost follows the number of names, not of ledger
rows, and no two names are compared that share nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import merchant_key
from ledgerspark.sources.sinks import write_once

# What payment services and banks write before the merchant's name.
PAYMENT_PREFIXES = (r"(?i)^\s*(SQ ?\*|TST ?\*|SP ?\*|PP ?\*|PAYPAL ?\*|(POS|CHECKCARD|DEBIT CARD) (DEBIT|PURCHASE)\b|CHECKCARD\b"
                    r"|(RECURRING )?(PAYMENT|PURCHASE) AUTHORIZED ON \d\d/\d\d\b)\s*")
# A last word that follows this many merchants also known without it is a
# town or a remark such as a refund, not part of a name.
MIN_PLACE_MERCHANTS = 3
# A cut-off word has at least this many letters left.
MIN_CUT_LETTERS = 3
# Shorter names differ by one letter too easily to be typing errors.
MIN_TYPO_LETTERS = 8
# No merchant's name is longer; longer texts are not searched for variants.
MAX_NAME_LETTERS = 100
# The right spelling occurs at least this many times as often as a wrong one.
TYPO_RATIO = 5


def merchant_name(description: Column) -> Column:
    """Merchant key of a description without its payment prefix; a name that
    starts again after its last word is read once."""
    key = merchant_key(F.regexp_replace(description, PAYMENT_PREFIXES, ""))
    return F.regexp_replace(key, r"^(\w+) (\w+) \1$", "$1 $2")


def _without_last(name: Column) -> Column:
    return F.regexp_replace(name, r" ?[^ ]+$", "")


def _last(name: Column) -> Column:
    return F.regexp_extract(name, r"[^ ]+$", 0)


def place_words(names: DataFrame) -> DataFrame:
    """Last words (``place``) that follow many merchants which also occur
    without them."""
    bases = names.select(F.col("name").alias("base"))
    return (names.select(_without_last(F.col("name")).alias("base"), _last(F.col("name")).alias("place"))
            .where("base <> ''").join(bases, "base", "left_semi")
            .groupBy("place").agg(F.count("*").alias("merchants"))
            .where(F.col("merchants") >= MIN_PLACE_MERCHANTS).select("place"))


def cut_names(names: DataFrame) -> DataFrame:
    """Names whose last word is cut off (``name``), with the whole name
    (``target``). A name that could be completed in two ways is left out."""
    last = _last(F.col("name"))
    known = names.where(F.length("name") <= MAX_NAME_LETTERS)
    lengths = F.sequence(F.lit(MIN_CUT_LETTERS), F.length(last) - 1)
    starts = known.where(F.length(last) > MIN_CUT_LETTERS).select(
        F.col("name").alias("target"), F.explode(F.transform(lengths, lambda n: F.concat(
            F.substring("name", 1, F.length("name") - F.length(last)), F.substring(last, F.lit(1), n)))).alias("name"))
    pairs = starts.join(known.select("name"), "name")
    return _only_target(pairs)


def misspelt_names(names: DataFrame) -> DataFrame:
    """Rare names (``name``) one letter away from a much more frequent one
    (``target``): a letter added, left out or changed, or two swapped."""
    known = names.where(F.length("name").between(MIN_TYPO_LETTERS, MAX_NAME_LETTERS))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    variants = known.select("name", "rows", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))).alias("variant"))
    right = variants.select("variant", F.col("name").alias("target"), F.col("rows").alias("target_rows"))
    letters = [F.array_sort(F.split(c, "")) for c in ("name", "target")]
    pairs = (variants.join(right, "variant").where(F.col("target_rows") >= F.col("rows") * TYPO_RATIO)
             .where((F.levenshtein("name", "target") == 1) | (letters[0] == letters[1])))
    return _only_target(pairs.select("name", "target").distinct())


def _only_target(pairs: DataFrame) -> DataFrame:
    """Pairs whose target is not itself replaced, for names with just one."""
    final = pairs.join(pairs.select(F.col("name").alias("target")).distinct(), "target", "left_anti")
    return (final.groupBy("name").agg(F.min("target").alias("target"), F.max("target").alias("other"))
            .where("target = other").drop("other"))


def _replaced(names: DataFrame, pairs: DataFrame) -> DataFrame:
    """Original names with ``merchant`` replaced where ``pairs`` say so."""
    return write_once(names.join(pairs.withColumnRenamed("name", "merchant"), "merchant", "left").select(
        "name", F.coalesce("target", "merchant").alias("merchant"), "rows"), "merchant_names")


def _current(names: DataFrame) -> DataFrame:
    return names.groupBy(F.col("merchant").alias("name")).agg(F.sum("rows").alias("rows"))


def merchant_groups(names: DataFrame) -> DataFrame:
    """(name, merchant) for distinct ``names`` (name, rows).

    Towns and remarks go first, then typing errors are mended, then cut-off
    words are completed, each on the names that the step before has left. A
    place word stays where a word of one or two letters is before it (CITY OF
    ...), and behind a single word that never occurs alone. Empty names stay
    as they are.
    """
    rest = names.select("name", _last(F.col("name")).alias("place"), _without_last(F.col("name")).alias("target"))
    alone = names.select(F.col("name").alias("target"), F.lit(True).alias("occurs"))
    moved = (rest.join(place_words(names), "place", "left_semi").join(alone, "target", "left")
             .where(F.col("occurs") | F.col("target").rlike(r" [^ ]{3,}$")).select("name", "target"))
    out = _replaced(names.select("name", F.col("name").alias("merchant"), "rows"), moved)
    out = _replaced(out, misspelt_names(_current(out)))
    return _replaced(out, cut_names(_current(out))).select("name", "merchant")


def merchant_resolution(ledger: DataFrame) -> DataFrame:
    """Per merchant key and the merchant it means: the ledger rows that have
    both. A key cut after a payment prefix can stand for several merchants."""
    keys = write_once(ledger.groupBy("description").agg(F.count("*").alias("rows"))
                      .groupBy(merchant_key(F.col("description")).alias("merchant_key"),
                               merchant_name(F.col("description")).alias("name"))
                      .agg(F.sum("rows").alias("rows")), "merchant_keys")
    groups = merchant_groups(keys.groupBy("name").agg(F.sum("rows").alias("rows")))
    return keys.join(groups, "name").groupBy("merchant_key", "merchant").agg(F.sum("rows").alias("rows"))
