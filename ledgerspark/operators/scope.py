"""Row selection: report scopes, complete months, card accounts, dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import (
    as_date, month_first_day, month_of, month_text, next_month_first_day)
from ledgerspark.session import broadcast_if_small, checkpoint_dir

# Account-name fragments (lower case) that mark a credit card account.
CARD_NAME_KEYWORDS = [
    "visa", "discover", "citi", "capital one", "amex", "sapphire", "savor",
    "credit", "mastercard",
]


def scoped_ledger(ledger: DataFrame, start_month: str | None = None,
                  end_month: str | None = None, person: str | None = None) -> DataFrame:
    """Dated rows of one person within an inclusive month range.

    Bounds become date comparisons, so they reach the Parquet scan as
    pushed filters instead of a per-row month text test.
    """
    cond = F.col("txn_date").isNotNull()
    if start_month:
        cond = cond & (F.col("txn_date") >= F.lit(month_first_day(start_month)))
    if end_month:
        cond = cond & (F.col("txn_date") < F.lit(next_month_first_day(end_month)))
    if person is not None:
        cond = cond & (F.col("person") == F.lit(person))
    return ledger.where(cond)


# Name under which all profiles are reported together.
ALL_PROFILES = "All Users"


def as_one_profile(ledger: DataFrame) -> DataFrame:
    """The rows of every known person under one name, for reports on the
    whole household. Rows without a person stay without one."""
    return ledger.withColumn("person", F.when(F.col("person").isNotNull(), F.lit(ALL_PROFILES)))


def observed_months(ledger: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs of dated rows of known persons.

    Accepts the raw ledger or rows that already carry ``month`` (enriched
    or pre-aggregated rows), so a job can derive months from the rows it
    already reads instead of scanning the ledger again.
    """
    if "month" in ledger.columns:
        return ledger.where(F.col("month").isNotNull() & F.col("person").isNotNull()).select(
            "person", "month").distinct()
    return (ledger.where(F.col("txn_date").isNotNull() & F.col("person").isNotNull())
            .select("person", month_of(F.col("txn_date")).alias("month")).distinct())


def complete_months(ledger: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Per person, observed months before the as-of month ranked newest first.

    A person with no month before the as-of month keeps all observed months.
    Ranks count observed months, so calendar gaps are skipped. The window
    runs over distinct months per person, a few hundred rows at most.
    """
    current = month_text(as_date(as_of))
    months = observed_months(ledger)
    by_person = Window.partitionBy("person")
    is_complete = F.col("month") < F.lit(current)
    ranked = (months
              .withColumn("has_complete", F.max(is_complete).over(by_person))
              .where(is_complete | ~F.col("has_complete"))
              .withColumn("rank", F.row_number().over(by_person.orderBy(F.col("month").desc()))))
    return ranked.select("person", "month", F.col("rank").cast("int").alias("rank"))


def card_accounts(ledger: DataFrame, declared_accounts: DataFrame) -> DataFrame:
    """Lower-cased account names treated as credit cards.

    Declared accounts of type ``Credit Card`` plus ledger accounts whose name
    holds a card keyword; owner does not matter.
    """
    declared = (declared_accounts.where(F.col("type") == "Credit Card")
                .select(F.lower("name").alias("account_lower")))
    lowered = F.lower(F.col("account"))
    named = F.lit(False)
    for kw in CARD_NAME_KEYWORDS:
        named = named | lowered.contains(kw)
    from_ledger = (ledger.where(F.col("account").isNotNull()).select(lowered.alias("account_lower"))
                   .distinct().where(named))
    return declared.unionByName(from_ledger).where(F.col("account_lower").isNotNull()).distinct()


def with_card_flag(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``is_card``: the row's lower-cased account is a card account.

    The card list (one row per account name) is materialised and broadcast
    when small, so flagging never shuffles the ledger by account.
    """
    checkpoint_dir(ledger.sparkSession)
    flagged = broadcast_if_small(
        cards.select(F.col("account_lower").alias("_card"), F.lit(True).alias("_is_card")).checkpoint())
    out = ledger.join(flagged, F.lower(ledger["account"]) == flagged["_card"], "left")
    return out.withColumn("is_card", F.coalesce("_is_card", F.lit(False))).drop("_card", "_is_card")


def ledger_dimensions(ledger: DataFrame) -> DataFrame:
    """Distinct months of dated rows and distinct non-null persons."""
    months = (ledger.where(F.col("txn_date").isNotNull())
              .select(F.lit("month").alias("kind"), month_of(F.col("txn_date")).alias("value")))
    persons = ledger.where(F.col("person").isNotNull()).select(
        F.lit("person").alias("kind"), F.col("person").alias("value"))
    return months.unionByName(persons).distinct()
