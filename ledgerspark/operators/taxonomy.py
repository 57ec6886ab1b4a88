"""Category taxonomy, cash-flow types and taxonomy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import month_of
from ledgerspark.functions.text import merchant_key
from ledgerspark.session import broadcast_if_small, literal_table

UNCATEGORIZED = "Uncategorized"

# Built-in categories per cash-flow type; they are always part of the
# effective taxonomy, whatever the user saved.
DEFAULT_TAXONOMY = {
    "Income": ["Salary", "Zelle Transfers", "Wages", "Income", "Rewards", "Refunds"],
    "Savings": ["Emergency Fund", "Brokerage", "Crypto", "Investments", "Roth IRA", "HSA"],
    "Expense": [
        "Dining", "Groceries", "Gas", "Merchandise", "Travel", "Housing", "Bills",
        "Personal Growth Expenses", "Debt", "Education", "Entertainment",
        "Food & Dining", "Gifts & Donations", "Health & Fitness", "Insurance",
        "Personal Care", "Pets", "Shopping", "Taxes", "Transportation",
        "Uncategorized", "Clothes", "Fees", "Car Expenses", "Subscription", "Fun",
    ],
    "Transfer": ["Transfer", "Credit Card Payment", "Card Payment", "CC Payment", "CC payment"],
}


def default_taxonomy(spark: SparkSession) -> DataFrame:
    """The built-in (category, type) rows as a small DataFrame."""
    rows = [(c, t) for t, cats in DEFAULT_TAXONOMY.items() for c in cats]
    return literal_table(spark, rows, "category string, type string")


def taxonomy_merge(saved: DataFrame) -> DataFrame:
    """Effective taxonomy: cleaned saved rows united with the defaults.

    Category names are trimmed, types trimmed and capitalised (first letter
    upper, rest lower); rows with a blank category or no type are dropped.
    A category may carry several types.
    """
    t = F.trim(F.col("type"))
    cleaned = saved.select(
        F.trim("category").alias("category"),
        F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))).alias("type"),
    ).where(F.col("category").isNotNull() & (F.col("category") != "") & F.col("type").isNotNull())
    return cleaned.unionByName(default_taxonomy(saved.sparkSession)).distinct()


def category_flows(taxonomy: DataFrame) -> DataFrame:
    """One row per category with flags for the types it carries.

    The result is bounded by the taxonomy's size (a user-maintained list),
    so joins against it stay map-side when the optimizer sees it is small.
    """
    return taxonomy.groupBy("category").agg(
        F.max(F.col("type") == "Transfer").alias("is_transfer"),
        F.max(F.col("type") == "Savings").alias("is_savings"),
        F.max(F.col("type") == "Income").alias("is_income"),
    )


def with_flow(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``flow``: Transfer, Savings, Income or Expense.

    Precedence follows the taxonomy types; an Uncategorized inflow counts
    as Income; null, unknown or differently spelled categories are Expense.
    """
    flows = broadcast_if_small(category_flows(taxonomy))
    joined = ledger.join(flows, on="category", how="left")
    flow = (
        F.when(F.col("is_transfer"), "Transfer")
        .when(F.col("is_savings"), "Savings")
        .when(F.col("is_income") | ((F.col("category") == UNCATEGORIZED) & (F.col("amount") > 0)), "Income")
        .otherwise("Expense")
    )
    return joined.withColumn("flow", flow).drop("is_transfer", "is_savings", "is_income")


def flow_types(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per ledger row: its month (``yyyy-MM``, null when undated) and flow."""
    return with_flow(ledger.select("seq", "txn_date", "category", "amount"), taxonomy).select(
        "seq", month_of(F.col("txn_date")).alias("month"), "flow")


def enrich(ledger: DataFrame, taxonomy: DataFrame, with_merchant: bool = False) -> DataFrame:
    """Dated rows of known persons with ``month`` and ``flow`` (and optionally
    the merchant key); the common input of the reports."""
    dated = ledger.where(F.col("txn_date").isNotNull() & F.col("person").isNotNull())
    out = with_flow(dated, taxonomy).withColumn("month", month_of(F.col("txn_date")))
    if with_merchant:
        out = out.withColumn("merchant", merchant_key(F.col("description")))
    return out


def taxonomy_migrate(ledger: DataFrame, saved: DataFrame, new_names: DataFrame) -> DataFrame:
    """Apply a new category list to the ledger.

    ``new_names`` has one column ``category``. Old names are the saved
    taxonomy's distinct trimmed non-blank categories; Uncategorized is
    ignored on both sides. Exactly one removed and one added name is a
    rename; otherwise every removed name falls back to Uncategorized.
    """
    old = (saved.select(F.trim("category").alias("category"))
           .where(F.col("category").isNotNull() & (F.col("category") != "")
                  & (F.col("category") != UNCATEGORIZED)).distinct())
    new = (new_names.select(F.trim("category").alias("category"))
           .where(F.col("category").isNotNull() & (F.col("category") != "")
                  & (F.col("category") != UNCATEGORIZED)).distinct())
    removed = old.join(new, "category", "left_anti")
    added = new.join(old, "category", "left_anti")
    # One row describing the change: rename target when it is a single swap.
    counts = removed.agg(F.count("*").alias("n_removed"), F.first("category").alias("removed_one")).crossJoin(
        added.agg(F.count("*").alias("n_added"), F.first("category").alias("added_one")))
    mapping = removed.crossJoin(counts).select(
        F.col("category").alias("old_category"),
        F.when((F.col("n_removed") == 1) & (F.col("n_added") == 1), F.col("added_one"))
        .otherwise(F.lit(UNCATEGORIZED)).alias("new_category"),
    )
    out = ledger.join(broadcast_if_small(mapping), ledger["category"] == mapping["old_category"], "left")
    return out.select("seq", F.coalesce("new_category", "category").alias("category"))
