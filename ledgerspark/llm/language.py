"""Language of a text by sparse logistic regression on character n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FEATURES = 1 << 15
NGRAMS = (1, 2, 3)
# The model is fitted on about this many documents of every language.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"

_SKIPPED = re.compile(r"[\W\d_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    """Whether a text has a letter; number signs such as ½ are none."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 1- to 3-grams of the letters of ``text``, with
    one space between words."""
    # Padding every block keeps memory bounded for texts of any length.
    clean = f" {_SKIPPED.sub(' ', text.lower()).strip()} "
    codes = np.frombuffer(clean.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(codes), _CHARS_PER_BLOCK):
        block = codes[at:at + _CHARS_PER_BLOCK + max(NGRAMS) - 1]
        rolling = np.zeros(len(block), dtype=np.uint64)
        for n in range(1, max(NGRAMS) + 1):
            if len(block) < n:
                break
            rolling = (rolling[:len(block) - n + 1] ^ block[n - 1:]) * _MIX
            rolling ^= rolling >> np.uint64(32)
            mine = rolling[:_CHARS_PER_BLOCK]
            counts += np.bincount((mine % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    return counts


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their weights: damped counts times the inverse
    document frequency, scaled to length one."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    norm = np.sqrt((values ** 2).sum())
    return at, values / norm if norm else values


@dataclass
class FollowTheLeader:
    """Multinomial logistic regression fitted by follow-the-regularised-leader.

    Weights come from the summed gradients on demand; the absolute penalty
    keeps weights of uninformative n-grams at zero, the squared one keeps the
    others small.
    """
    classes: int
    rate: float = 0.5
    absolute: float = 0.02
    squared: float = 0.1

    def __post_init__(self) -> None:
        self.gradients = np.zeros((FEATURES, self.classes))
        self.squares = np.zeros((FEATURES, self.classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.absolute, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.squared)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(values @ w)
        error[label] -= 1
        g = values[:, None] * error
        old = self.squares[at]
        self.squares[at] = old + g ** 2
        self.gradients[at] += g - (np.sqrt(old + g ** 2) - np.sqrt(old)) / self.rate * w


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, values = tfidf(text, self.idf)
        chances = softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with a letter, and in how many of them each feature occurs."""
    def count(batches):
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text and has_letter(text):
                    total[:-1] += ngram_counts(text) > 0
                    total[-1] += 1
        found = np.flatnonzero(total)
        if len(found):
            yield pd.DataFrame({"feature": found.astype("int32"), "n": total[found]})

    rows = docs.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = np.zeros(FEATURES + 1, dtype=np.int64)
    for r in rows.collect():
        total[r["feature"]] = r["n"]
    return int(total[-1]), total[:-1]


def train(docs: DataFrame, epochs: int = 4, seed: int = 7, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Model of the languages in ``docs`` (text, lang).

    Document frequencies cover all of ``docs``. The weights are fitted on a
    seeded sample of about ``per_language`` documents of each language, a
    fifth of which only serves to set the temperature.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    n, frequency = document_frequencies(known)
    idf = np.log((1 + n) / (1 + frequency)) + 1
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    chance = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, per_language / size)]) if sizes else None

    @F.pandas_udf("feature array<int>, value array<float>")
    def features(text: pd.Series) -> pd.DataFrame:
        rows = [tfidf(t, idf) for t in text]
        return pd.DataFrame({"feature": [a.astype("int32") for a, _ in rows], "value": [v.astype("float32") for _, v in rows]})

    rows = []
    if sizes:
        draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_003)) / 1_000_003
        sample = known.where(draw < chance[F.col("lang")]).dropDuplicates(["text", "lang"])
        rows = sample.select("lang", F.xxhash64("text").alias("at"), features("text").alias("x")).orderBy("at", "lang").collect()
    languages = sorted({r["lang"] for r in rows})
    examples = [(np.array(r["x"]["feature"]), np.array(r["x"]["value"]), languages.index(r["lang"]))
                for r in rows if r["x"]["feature"]]
    fitted = [e for i, e in enumerate(examples) if i % 5 or len(examples) < 10]
    held = [e for i, e in enumerate(examples) if i % 5 == 0] or fitted
    model = FollowTheLeader(max(len(languages), 1))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(fitted)):
            model.learn(*fitted[i])
    weights = model.weights()
    scores = np.array([v @ weights[a] for a, v, _ in held]).reshape(len(held), model.classes)
    return LanguageModel(languages, idf, weights, best_temperature(scores, [y for *_, y in held]))


def best_temperature(scores: np.ndarray, labels: list[int]) -> float:
    """The divisor of the scores under which the labels are most likely."""
    def loss(t: float) -> float:
        return -np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if labels else 1.0


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) per row of ``docs`` from its whole text:
    ``und`` with score 0 for null texts and texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in text], columns=["lang_pred", "score"])

    return docs.select("doc_id", guess("text").alias("p")).select("doc_id", "p.*")


def hash_remainder(doc_id: str, n: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``n``; null ids
    count as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % n


def identify_languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Language of every document, learned from the labelled ones.

    Returns (doc_id, held_out, lang_pred, score). Documents of the held-out
    fold take no part in training, so their labels can judge the model.
    """
    fold = hash_remainder("doc_id", folds)
    predicted = predict(docs, train(docs.where(fold != held_out_fold)))
    return predicted.select("doc_id", (fold == held_out_fold).alias("held_out"), "lang_pred", "score")
