"""Text expressions: merchant keys and keyword tests.

Everything here is a plain Column expression, so it stays inside Spark's
generated code; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descriptions that name one of these services map straight to a fixed key.
# Each entry: key, any-of substrings of the upper-cased text, and (for two
# card issuers) a second any-of list that must also match.
MERCHANT_ALIASES = [
    ("AMAZON PRIME", ["AMAZON PRIME", "AMZN PRIME", "AMZNPRIME"], None),
    ("GOOGLE FI", ["GOOGLE FI", "GOOGLE *FI", "GOOGLE*FI"], None),
    ("NETFLIX", ["NETFLIX"], None),
    ("SPOTIFY", ["SPOTIFY"], None),
    ("STARBUCKS", ["STARBUCKS"], None),
    ("CLASSPASS", ["CLASSPASS"], None),
    ("WALMART", ["WALMART", "WM SUPERCENTER", "WAL-MART"], None),
    ("CHASE AUTOPAY", ["CHASE AUTOPAY", "CHASE AUTO-PMT"], None),
    ("DISCOVER PYMT", ["DISCOVER"], ["PYMT", "PAYMENT", "AUTOPAY"]),
    ("CAPITAL ONE AUTOPAY", ["CAPITAL ONE"], ["AUTOPAY", "CRCARDPMT", "PYMT"]),
    ("WEALTHFRONT", ["WEALTHFRONT"], None),
    ("FIDELITY", ["FID BKG SVC", "FIDELITY"], None),
]

# Statement noise blanked out before the key is taken: "null" followed by
# masked digits, store numbers, runs of asterisks and digits.
MERCHANT_NOISE_PATTERN = r"(?iU)null\s*[X\d]+|#\s*\d+|[*\d]+"

# Whole words (any case) that are location or status noise, not merchant.
MERCHANT_NOISE_WORDS = [
    "IN", "CA", "MI", "NY", "TX", "FL", "MD", "MT", "OR", "WA", "NV",
    "CLEARED", "PENDING", "TROY", "IRVINE", "TUSTIN",
]

# Number of leading words that form the merchant key.
MERCHANT_KEY_WORDS = 3


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of the literal ``needles``.

    One pattern instead of a test per word keeps the generated code small."""
    return text.rlike("|".join(re.escape(n) for n in needles))


def merchant_key(description: Column) -> Column:
    """Normalised merchant key of a raw statement description.

    Null descriptions give ``UNKNOWN``; a known service gives its fixed key;
    anything else is cleaned of store numbers and location noise and cut to
    its first three upper-case words (possibly the empty string).
    """
    upper = F.upper(description)
    expr = F.when(description.isNull(), F.lit("UNKNOWN"))
    for key, any_of, also_any_of in MERCHANT_ALIASES:
        cond = contains_any(upper, any_of)
        if also_any_of:
            cond = cond & contains_any(upper, also_any_of)
        expr = expr.when(cond, F.lit(key))
    noise_words = r"(?iU)\b(" + "|".join(MERCHANT_NOISE_WORDS) + r")\b"
    cleaned = F.regexp_replace(description, MERCHANT_NOISE_PATTERN, " ")
    cleaned = F.regexp_replace(cleaned, noise_words, " ")
    words = F.regexp_extract_all(F.upper(cleaned), F.lit("[A-Z]+"), 0)
    key = F.array_join(F.slice(words, 1, MERCHANT_KEY_WORDS), " ")
    return expr.otherwise(key)


def lower_text(description: Column) -> Column:
    """Lower-cased description where a missing one reads as ``nan``.

    Keyword rules test the text form of the stored value, and a missing
    description prints as ``nan`` there, so ``nan`` keywords can match it.
    """
    return F.coalesce(F.lower(description), F.lit("nan"))


def contains_literal_ci(text: Column, needle: Column) -> Column:
    """Case-insensitive literal substring test (no regex meaning)."""
    return F.instr(F.lower(text), F.lower(needle)) > 0


def is_blank(c: Column) -> Column:
    """True for null or all-space text."""
    return c.isNull() | (F.trim(c) == "")
