"""Category classifier: TF-IDF features and multinomial naive Bayes, written
as joins and aggregations so training and scoring scale with the ledger.

Training explodes distinct descriptions into (text, term) pairs and aggregates
per term and per (class, term); the model is three tables (vocabulary with idf,
class priors with the default likelihood, and the sparse class-term
likelihoods). Scoring works on distinct descriptions: each is gathered into
one short row of its terms, and only its best class leaves the scoring, so no
(row, class, term) grid is ever shuffled.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import as_date
from ledgerspark.operators.taxonomy import UNCATEGORIZED
from ledgerspark.session import dealt_by
from ledgerspark.sources.sinks import write_once, write_table

# A model needs at least this many training rows.
MIN_TRAINING_ROWS = 5
# Suggestions below this probability are not offered.
MIN_SUGGESTION_PROBABILITY = 0.05
# This many terms, those seen by the most classes, are scored from a matrix
# that every task holds; the classes of all other terms are joined.
SHARED_TERMS = 4000
# Descriptions scored at a time within a task.
SCORED_ROWS = 1000


def tokens_of(description: Column) -> Column:
    """Lower-cased word tokens (two or more word characters)."""
    tokens = F.regexp_extract_all(F.lower(description), F.lit(r"(?U)\w\w+"), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def terms_of(tokens: Column) -> Column:
    """The tokens followed by the pairs of adjacent tokens joined by one
    space."""
    before_last = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.concat(tokens, F.zip_with(before_last, F.slice(tokens, 2, F.size(tokens)),
                                       lambda x, y: F.concat(x, F.lit(" "), y)))


def training_rows(ledger: DataFrame) -> DataFrame:
    """Rows with a description and a real category."""
    return ledger.where(F.col("description").isNotNull() & F.col("category").isNotNull()
                        & (F.col("category") != UNCATEGORIZED))


def term_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, term, tf) for each row's terms."""
    return (rows.select(*keys, F.explode(terms_of(tokens_of(F.col("description")))).alias("term"))
            .groupBy(*keys, "term").agg(F.count("*").alias("tf")))


def text_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, term, tf) like ``term_counts``, for rows that share their keys
    with no other row. Every row counts its own terms, so no task gathers
    the terms of many rows to count them."""
    terms = (texts.select(*keys, tokens_of(F.col("description")).alias("_tokens"))
             .select(*keys, F.sort_array(terms_of(F.col("_tokens"))).alias("_terms")))
    # Where each term starts in the sorted list; it ends where the next one starts.
    starts = F.filter(F.transform("_terms", lambda t, i: F.when(~t.eqNullSafe(F.get("_terms", i - 1)), i)),
                      lambda i: i.isNotNull())
    ends = F.concat(F.slice("_starts", 2, F.size("_starts")), F.array(F.size("_terms")))
    counted = F.zip_with("_starts", ends, lambda start, end: F.struct(
        F.get("_terms", start).alias("term"), (end - start).cast("bigint").alias("tf")))
    return (terms.select(*keys, "_terms", starts.alias("_starts")).select(*keys, F.inline(counted))
            .where(F.col("term").isNotNull()))


def _normalised(weighted: DataFrame, key: str) -> DataFrame:
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("raw") / F.col("_norm")).alias("weight"))


def tfidf_features(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training features and vocabulary.

    Returns ``(features, vocabulary)``: features are (seq, term, weight)
    L2-normalised per row; the vocabulary is (term, idf) with
    idf = ln((1 + n) / (1 + df)) + 1.
    """
    train = training_rows(ledger)
    n = train.agg(F.count("*").alias("n"))
    tf = term_counts(train, "seq")
    vocab = (tf.groupBy("term").agg(F.count("*").alias("df")).crossJoin(n)
             .select("term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")))
    weighted = tf.join(vocab, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    return _normalised(weighted, "seq").where(F.col("weight") > 0), vocab


@dataclasses.dataclass
class NaiveBayesModel:
    """Model tables: ``vocabulary`` (term, idf), ``classes`` (category,
    log_prior, log_default) and ``likelihoods`` (category, term,
    log_likelihood, only where the class saw the term)."""

    vocabulary: DataFrame
    classes: DataFrame
    likelihoods: DataFrame

    def save(self, path: str) -> "NaiveBayesModel":
        """Write the three tables under ``path`` and return the model read
        back from storage."""
        return NaiveBayesModel(write_table(self.vocabulary, f"{path}/vocabulary"),
                               write_table(self.classes, f"{path}/classes"),
                               write_table(self.likelihoods, f"{path}/likelihoods"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        return NaiveBayesModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/classes"),
                               spark.read.parquet(f"{path}/likelihoods"))


def classifier_train(ledger: DataFrame) -> NaiveBayesModel:
    """Multinomial naive Bayes (add-one smoothing) on TF-IDF weights of the
    labelled descriptions. With fewer than five training rows every model
    table is empty (no model).

    A row's weights depend only on its description, so each distinct labelled
    description is weighed once and counts as often as the ledger holds it.
    """
    texts = write_once(training_rows(ledger).groupBy("description", "category").agg(F.count("*").alias("copies"))
                       .withColumn("text", F.monotonically_increasing_id()), "labelled-texts")
    stats = texts.agg(F.sum("copies").alias("n"))
    of_text = ["text", "category", "copies"]
    tf = write_once(text_terms(texts, *of_text), "labelled-terms")
    vocab = write_once(tf.groupBy("term").agg(F.sum("copies").alias("df")).crossJoin(stats)
                       .select("term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")), "vocabulary")
    # The vocabulary takes many times the room of its stored file, so it is never broadcast.
    n_terms = tf.count()
    raw = dealt_by(tf, n_terms, "term").join(vocab.hint("merge"), "term").select(
        *of_text, "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("text")))
    weighted = dealt_by(raw, n_terms, "text").withColumn("norm", norm)
    w_ct = write_once(weighted.groupBy("category", "term").agg(
        F.sum(F.col("copies") * F.col("raw") / F.col("norm")).alias("w_ct")), "class-terms")
    enough = stats.crossJoin(vocab.agg(F.count("*").alias("V"))).where(F.col("n") >= MIN_TRAINING_ROWS)
    per_class = (texts.groupBy("category").agg(F.sum("copies").alias("n_c"))
                 .join(w_ct.groupBy("category").agg(F.sum("w_ct").alias("w_c")), "category", "left")
                 .fillna(0.0, ["w_c"]))
    classes = per_class.crossJoin(enough).select(
        "category", F.log(F.col("n_c") / F.col("n")).alias("log_prior"),
        F.log(1 / (F.col("w_c") + F.col("V"))).alias("log_default"),
        (F.col("w_c") + F.col("V")).alias("_den"))
    likelihoods = w_ct.where(F.col("w_ct") > 0).join(F.broadcast(classes), "category").select(
        "category", "term", F.log((F.col("w_ct") + 1) / F.col("_den")).alias("log_likelihood"))
    vocab_out = vocab.crossJoin(enough).select("term", "idf")
    return NaiveBayesModel(vocab_out, classes.drop("_den"), likelihoods)


def model_table(model: NaiveBayesModel) -> DataFrame:
    """The model as one table: (category, term, log_likelihood, log_prior,
    log_default)."""
    return model.likelihoods.join(F.broadcast(model.classes), "category").select(
        "category", "term", "log_likelihood", "log_prior", "log_default")


def _scorer(classes: pd.DataFrame, shared: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores rows of term weights; ``shared`` has a row of class values per
    shared term. Ties go to the first class by name."""
    prior, default = classes["log_prior"].to_numpy(), classes["log_default"].to_numpy()
    names, place = classes["category"].to_numpy(), {}
    for i, name in enumerate(classes["lower"]):
        place.setdefault(name, []).append(i)

    def flat(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(column)), column.map(len)), np.concatenate(column.to_list())

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        scores = prior + default * rows["total"].to_numpy()[:, None]
        row, at = flat(rows["shared_at"])
        if len(row):
            found, starts = np.unique(row, return_index=True)
            weights = flat(rows["shared_weight"])[1]
            scores[found] += np.add.reduceat(weights[:, None] * shared[at.astype(int)], starts)
        row, at = flat(rows["other_at"])
        np.add.at(scores, (row, at.astype(int)), flat(rows["other_value"])[1])
        top = scores.max(axis=1)
        lse = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        for i, gone in enumerate(rows["gone"]):
            for name in gone:
                scores[i, place.get(name, [])] = -np.inf
        first = scores.argmax(axis=1)
        score = scores[np.arange(len(rows)), first]
        return pd.DataFrame({"description": rows["description"], "dismissed": rows["dismissed"],
                             "guess": np.where(np.isneginf(score), None, names[first]), "probability": np.exp(score - lse)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SCORED_ROWS):
                yield best(batch.iloc[start:start + SCORED_ROWS])

    return run


def best_classes(rows: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Per distinct (``description``, ``dismissed``), nulls included: the most
    probable class that the dismissed text does not name (``guess``, null if
    none is left) and its ``probability`` among all classes. Empty when there
    is no model."""
    spark = rows.sparkSession
    # One row per category of the user's taxonomy.
    classes = model.classes.select("*", F.lower("category").alias("lower")).orderBy("category").toPandas()
    result = "description string, dismissed string, guess string, probability double"
    if classes.empty:
        return spark.createDataFrame([], result)
    pairs = write_once(rows.select("description", "dismissed").distinct(), "scored-texts")
    places = spark.createDataFrame([(c, i) for i, c in enumerate(classes["category"])], "category string, at int")
    of_term = write_once(
        model.likelihoods.join(F.broadcast(model.classes.join(places, "category")), "category").groupBy("term").agg(
            F.collect_list(F.struct("at", (F.col("log_likelihood") - F.col("log_default")).alias("delta"))).alias("by_class")),
        "term-classes")
    top = of_term.orderBy(F.size("by_class").desc(), "term").limit(SHARED_TERMS).select(
        "term", F.col("by_class.at").alias("at"), F.col("by_class.delta").alias("delta")).toArrow().to_pandas()
    shared = np.zeros((len(top), len(classes)))
    for i, (at, delta) in enumerate(zip(top["at"], top["delta"])):
        shared[i, at] = delta
    numbered = spark.createDataFrame([(t, i) for i, t in enumerate(top["term"])], "term string, shared int")
    # Terms with their classes take many times the room of their stored files, so they are never broadcast.
    terms = (model.vocabulary.join(of_term.hint("merge"), "term", "left").join(F.broadcast(numbered), "term", "left")
             .withColumn("by_class", F.when(F.col("shared").isNull(), F.col("by_class"))))

    texts = pairs.select("description").where(F.col("description").isNotNull()).distinct()
    n_terms = texts.agg(F.sum(F.size(terms_of(tokens_of(F.col("description")))))).first()[0] or 0
    raw = F.col("raw")
    known = (dealt_by(text_terms(texts, "description"), n_terms, "term").join(terms.hint("merge"), "term")
             .withColumn("raw", F.col("tf") * F.col("idf")))
    weights = dealt_by(known, n_terms, "description").groupBy("description").agg(
        F.sum(raw).alias("sum"), F.sqrt(F.sum(raw * raw)).alias("norm"),
        F.collect_list(F.when(F.col("shared").isNotNull(), F.struct("shared", "raw"))).alias("s"),
        F.flatten(F.collect_list(F.transform("by_class", lambda c: F.struct(
            c["at"].alias("at"), (c["delta"] * raw).alias("value"))))).alias("o"))

    def scaled(values: str) -> Column:
        return F.coalesce(F.transform(values, lambda v: v / F.col("norm")), F.array().cast("array<double>"))

    def whole(values: str) -> Column:
        return F.coalesce(F.col(values), F.array().cast("array<int>"))

    inputs = pairs.join(weights, "description", "left").select(
        "description", "dismissed", dismissed_lower(F.col("dismissed")).alias("gone"),
        F.coalesce(F.col("sum") / F.col("norm"), F.lit(0.0)).alias("total"),
        whole("s.shared").alias("shared_at"), scaled("s.raw").alias("shared_weight"),
        whole("o.at").alias("other_at"), scaled("o.value").alias("other_value"))
    return inputs.mapInPandas(_scorer(classes, shared), result)


def classifier_predict(ledger: DataFrame, model: NaiveBayesModel, *keep: str) -> DataFrame:
    """Per ledger row: most probable category and its probability (2 places);
    Uncategorized and 0 without a model. Further columns of the ledger to
    ``keep`` come after these."""
    rows = ledger.select(*dict.fromkeys(["seq", "description", *keep]))
    best = best_classes(rows.withColumn("dismissed", F.lit(None).cast("string")), model).select(
        F.col("description").alias("_pd"), "guess", "probability")
    return rows.join(best, F.col("description").eqNullSafe(F.col("_pd")), "left").select(
        rows["seq"], F.coalesce("guess", F.lit(UNCATEGORIZED)).alias("category"),
        F.coalesce(F.bround("probability", 2), F.lit(0.0)).alias("confidence"), *[rows[c] for c in keep])


def backtest_rows(ledger: DataFrame, test_from: str | _dt.date) -> tuple[DataFrame, DataFrame]:
    """Labelled, dated rows before ``test_from``, which train a model, and
    those from then on, which test it."""
    rows = training_rows(ledger).where(F.col("txn_date").isNotNull())
    day = F.lit(as_date(test_from))
    return rows.where(F.col("txn_date") < day), rows.where(F.col("txn_date") >= day)


def backtest_scores(tested: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Per category that tested rows store or are predicted as: how many
    store it (``actual``), are ``predicted`` as it and both (``correct``),
    with precision and recall (null without a divisor)."""
    predicted = classifier_predict(tested.withColumnRenamed("category", "stored"), model, "stored")
    pairs = (predicted.groupBy(F.col("stored").alias("category"), F.col("category").alias("guess"))
             .agg(F.count("*").alias("n")))
    n, none = F.col("n"), F.lit(0).cast("bigint")

    def side(category: Column, *counts: Column) -> Column:
        return F.struct(category.alias("category"), *[c.alias(name) for c, name in zip(counts, ("actual", "predicted", "correct"))])

    sides = F.array(side(F.col("category"), n, none, none),
                    side(F.col("guess"), none, n, F.when(F.col("category") == F.col("guess"), n).otherwise(none)))
    totals = pairs.select(F.inline(sides)).groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("actual", "predicted", "correct")])
    return totals.select("*", F.try_divide("correct", "predicted").alias("precision"),
                         F.try_divide("correct", "actual").alias("recall"))


def dismissed_lower(raw: Column) -> Column:
    """Dismissed names from the stored text: comma-split, trimmed,
    lower-cased, empty pieces dropped."""
    pieces = F.transform(F.split(F.coalesce(raw, F.lit("")), ","), lambda x: F.lower(F.trim(x)))
    return F.filter(pieces, lambda x: x != "")


def next_best_category(ledger: DataFrame, model: NaiveBayesModel, dismissed_col: str = "dismissed") -> DataFrame:
    """For Uncategorized rows: the most probable class not dismissed (no
    renormalising); Uncategorized and 0 when none is left or the best is
    below 5%.

    ``ledger`` carries the stored (comma-joined) dismissed text.
    """
    rows = ledger.where(F.col("category") == UNCATEGORIZED).withColumn("dismissed", F.col(dismissed_col))
    best = best_classes(rows, model).withColumnsRenamed({"description": "_pd", "dismissed": "_gone"})
    j = rows.join(best, F.col("description").eqNullSafe(F.col("_pd")) & F.col("dismissed").eqNullSafe(F.col("_gone")), "left")
    ok = F.col("guess").isNotNull() & (F.col("probability") >= MIN_SUGGESTION_PROBABILITY)
    return j.select("seq", "txn_id", "person", "txn_date", "amount",
                    F.when(ok, F.col("guess")).otherwise(F.lit(UNCATEGORIZED)).alias("suggestion"),
                    F.when(ok, F.bround("probability", 2)).otherwise(F.lit(0.0)).alias("confidence"))


def review_queue(suggestions: DataFrame, k: int = 50) -> DataFrame:
    """Per person, the ``k`` most confident suggestions, newest first on
    ties."""
    from pyspark.sql import Window
    w = Window.partitionBy("person").orderBy(F.col("confidence").desc(), F.col("txn_date").desc_nulls_last(),
                                             F.col("seq").asc())
    ranked = (suggestions.where(F.col("person").isNotNull())
              .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k))
    return ranked.select("person", "rank", "seq", "txn_id", "suggestion", "confidence",
                         F.when(F.col("amount") > 0, "Income").otherwise("Expense").alias("type"))
