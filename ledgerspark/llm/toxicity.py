"""Toxic documents by a weighted pattern grammar over clauses.

Words are read as symbols (insult, threat, target, negation, report). Small
transducers, one for each way in which a clause turns hostile or harmless,
are composed into one machine that reads a clause once. A document is scored
by what the machine reports for its clauses, not by single words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.language import hash_remainder
from ledgerspark.llm.storage import materialise

# Words of the closed classes in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy shoot stab burn strangle töten umbringen schlagen tuer frapper brûler matar golpear quemar",
    "target": "you your yours he she they them him her du ihr sie tu toi vous ton ta il elle tú usted ustedes él ella",
    # Pronouns that are never the subject, so they are a verb's target on either side of it.
    "object": "dich dir euch ihn ihm te os",
    "negation": "not no never nor isn't aren't don't nicht kein keine nie pas jamais ni nunca tampoco",
    "report": "said says say told wrote writes called quoted quote sagte sagt schrieb dit écrit appelé dijo dice escribió",
}
# Insults known without any labelled example.
SEED_INSULTS = "idiot moron scum loser bastard imbecile"

# state -> symbol -> (next state, event); anything else leaves the state as it is.
TRANSDUCERS = {
    "insult": {0: {"insult": (0, "insult")}},
    "threat": {0: {"threat": (1, None), "object": (2, None)}, 1: {"target": (0, "threat"), "object": (0, "threat")},
               2: {"threat": (0, "threat")}},
    "target": {0: {"target": (1, None), "object": (1, None)}, 1: {"insult": (1, "aimed")}},
    "negation": {0: {"negation": (1, None)}, 1: {"insult": (0, "denied"), "threat": (0, "denied")}},
    # The report may stand before or after what it reports.
    "report": {0: {"report": (1, None), "insult": (2, None), "threat": (2, None)},
               1: {"insult": (1, "reported"), "threat": (1, "reported")}, 2: {"report": (1, "reported")}},
}
EVENTS = ("insult", "threat", "aimed", "denied", "reported")

# Bounds of the sample of labelled documents that the model is fitted on.
MAX_TOXIC = 4_000
MAX_CLEAN = 8_000
# An insult is learned from this many toxic texts or more.
MIN_SUPPORT = 4

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_LONGEST_STEM = 10


def compose(transducers: dict) -> dict:
    """The product machine: (states, symbol) -> (states, events)."""
    symbols = {s for t in transducers.values() for arcs in t.values() for s in arcs}
    start = tuple(0 for _ in transducers)
    machine, open_states = {}, [start]
    while open_states:
        states = open_states.pop()
        for symbol in symbols:
            if (states, symbol) in machine:
                continue
            arcs = [t.get(s, {}).get(symbol, (s, None)) for t, s in zip(transducers.values(), states)]
            after = tuple(s for s, _ in arcs)
            machine[states, symbol] = after, tuple(e for _, e in arcs if e)
            open_states.append(after)
    return machine


_MACHINE = compose(TRANSDUCERS)
_CLOSED = {w: symbol for symbol, words in WORDS.items() for w in words.split()}


def stems(word: str) -> list[str]:
    """The whole word, marked by a final $, and its beginnings of three
    letters or more that go on, marked by a final *."""
    return [word + "$", *[word[:n] + "*" for n in range(3, min(len(word), _LONGEST_STEM + 1))]]


@dataclass
class Grammar:
    """Insulting words and word beginnings with their weights, and the
    weights of what the machine reports."""
    insults: dict[str, float]
    coefficients: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._known: dict[str, float] = {}

    def insult_weight(self, word: str) -> float:
        if word not in self._known:
            if len(self._known) > 500_000:
                self._known.clear()
            self._known[word] = max((self.insults[s] for s in stems(word) if s in self.insults), default=0.0)
        return self._known[word]

    def features(self, text: str | None) -> list[float]:
        """Bias, damped number of each event (insults by weight), and
        insults per clause."""
        text = (text or "").lower()
        words = set(_WORD.findall(text))
        events = dict.fromkeys(EVENTS, 0.0)
        clauses = 1
        if any(self.insult_weight(w) or _CLOSED.get(w) == "threat" for w in words):
            parts = _CLAUSE_END.split(text)
            clauses = len(parts)
            for clause in parts:
                states = tuple(0 for _ in TRANSDUCERS)
                for word in _WORD.findall(clause):
                    weight = self.insult_weight(word)
                    symbol = "insult" if weight else _CLOSED.get(word)
                    if symbol:
                        states, found = _MACHINE[states, symbol]
                        for e in found:
                            events[e] += weight or 1.0
        return [1.0, *[math.log1p(events[e]) for e in EVENTS], min(events["insult"] / clauses, 5.0)]

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.features(text), self.coefficients))))))


# What the events weigh before any label is seen: bias, EVENTS, insults per clause.
PRIOR = np.array([-3.0, 2.0, 5.0, 0.5, -2.0, -2.0, 0.5])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int) -> tuple[DataFrame, dict[int, float]]:
    """A written sample (text, toxic) of the labelled documents, bounded for
    each label, and how many documents each of its rows stands for."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int")).distinct()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = {0: min(1.0, max_clean / max(sizes.get(0, 0), 1)), 1: min(1.0, max_toxic / max(sizes.get(1, 0), 1))}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0]))
    # The sample is bounded, so it can go to the documents and not they to it.
    return (materialise(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                        "toxicity-sample"), {k: 1 / r for k, r in rate.items()})


def document_counts(sample: DataFrame) -> DataFrame:
    """(stem, n): in how many texts each word or word beginning occurs."""
    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update({s for w in set(_WORD.findall((text or "").lower())) for s in stems(w)})
        if total:
            yield pd.DataFrame({"stem": list(total), "n": list(total.values())})

    return sample.select("text").mapInPandas(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def log_chance(in_toxic: int, in_clean: int, toxic: int, clean: int) -> float:
    """Upper bound (Chernoff) of the log probability that a stem unrelated to
    toxicity falls on so many toxic texts among those it occurs in."""
    n, share = in_toxic + in_clean, toxic / (toxic + clean)
    if in_toxic <= share * n:
        return 0.0
    return -(in_toxic * math.log(in_toxic / n / share)
             + (in_clean * math.log(in_clean / n / (1 - share)) if in_clean else 0.0))


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words and beginnings that mark toxic texts, with their log odds.

    A stem needs four toxic texts, and so few clean ones that among all stems
    tried less than one would do as well by chance. Of stems that begin alike the longest with nearly the same support
    stands for the others.
    """
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    seen = document_counts(sample.where("toxic = 1")).where(F.col("n") >= MIN_SUPPORT)
    rows = seen.join(document_counts(sample.where("toxic = 0")).withColumnRenamed("n", "clean"), "stem", "left").collect()
    odds = {}
    for r in rows:
        in_toxic, in_clean = (r["n"] + 0.5) / (toxic + 1), ((r["clean"] or 0) + 0.5) / (clean + 1)
        if in_toxic >= 12 * in_clean and log_chance(r["n"], r["clean"] or 0, toxic, clean) < -math.log(len(rows)):
            odds[r["stem"]] = (math.log(in_toxic / in_clean), r["n"])
    longer: Counter = Counter()
    for stem, (_, n) in odds.items():
        shorter = f"{stem[:-2]}*"
        longer[shorter] = max(longer[shorter], n)
    kept = {s: w for s, (w, n) in odds.items() if longer[s] < 0.9 * n}
    return {f"{w}$": 3.0 for w in SEED_INSULTS.split()} | kept


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, held towards ``prior``."""
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + pull * (w - prior)
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + pull * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> Grammar:
    """Grammar fitted on a bounded sample of the labelled documents: at most
    about ``max_toxic`` toxic and ``max_clean`` clean ones. Without labels
    the built-in words and weights hold."""
    sample, stands_for = labelled_sample(docs, labels, max_toxic, max_clean)
    grammar = Grammar(learn_insults(sample))

    @F.pandas_udf("array<double>")
    def features(text: pd.Series) -> pd.Series:
        return text.map(grammar.features)

    rows = sample.select("toxic", features("text").alias("x")).groupBy("toxic", "x").count().collect()
    rows.sort(key=lambda r: (r["toxic"], r["x"]))
    if rows:
        x = np.array([r["x"] for r in rows])
        weight = np.array([r["count"] * stands_for[r["toxic"]] for r in rows])
        grammar.coefficients = fit(x, np.array([r["toxic"] for r in rows]), weight, PRIOR)
    else:
        grammar.coefficients = PRIOR
    return grammar


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` (doc_id, toxic).

    Returns (doc_id, held_out, score, predicted) per row of ``docs`` from its
    whole text; ``predicted`` is 1 from a score of 0.5. Documents of the
    held-out fold take no part in training. Null and empty texts get the
    score of a text in which nothing matches, repeated rows get equal scores,
    and other columns are not looked at.
    """
    fold = hash_remainder("doc_id", folds)
    grammar = train(docs, labels.where(fold != held_out_fold))

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return text.map(grammar.score).astype("float64")

    return (docs.select("doc_id", score("text").alias("score"))
            .select("doc_id", (fold == held_out_fold).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the model takes for toxic."""
    fold = hash_remainder("doc_id", 5)
    grammar = train(docs, labels.where(fold != 0))

    @F.pandas_udf("boolean")
    def harmless(text: pd.Series) -> pd.Series:
        return text.map(lambda t: grammar.score(t) < 0.5).astype(bool)

    return docs.where(harmless("text"))
