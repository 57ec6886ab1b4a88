"""TF-IDF and naive Bayes against a direct Python computation on built rows."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from ledgerspark import session
from ledgerspark.operators import classifier as nb
from tests.helpers import ledger_df

# Made-up statement descriptions and labels for the test.
ROWS = [
    ("GREEN VALLEY MARKET 12", "Groceries"), ("green valley market", "Groceries"), ("VALLEY MARKET", "Groceries"),
    ("CITY CINEMA", "Entertainment"), ("CITY CINEMA TICKETS", "Entertainment"), ("ACME PAYROLL", "Salary"),
    ("ACME PAYROLL DEP", "Salary"), ("!!", "Groceries"), ("CAFÉ CENTRAL", "Dining"), ("cafe central", "Dining"),
    ("GREEN VALLEY OUTLET", "Uncategorized"), ("UNKNOWN SHOP", "Uncategorized"), (None, "Uncategorized"),
    ("CITY CINEMA", None), ("ZZZ", "Uncategorized"),
]


def _terms(text):
    toks = re.findall(r"(?u)\b\w\w+\b", text.lower())
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def _python_model():
    train = [(i + 1, d, c) for i, (d, c) in enumerate(ROWS) if d is not None and c not in (None, "Uncategorized")]
    n = len(train)
    tf = {seq: Counter(_terms(d)) for seq, d, _ in train}
    df = Counter(t for c in tf.values() for t in c)
    idf = {t: math.log((1 + n) / (1 + k)) + 1 for t, k in df.items()}

    def weights(text):
        raw = {t: c * idf[t] for t, c in Counter(_terms(text)).items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm else {}

    classes = sorted({c for _, _, c in train})
    w_ct = defaultdict(float)
    w_c = defaultdict(float)
    for seq, d, c in train:
        for t, v in weights(d).items():
            w_ct[(c, t)] += v
            w_c[c] += v
    prior = {c: math.log(sum(1 for *_, k in train if k == c) / n) for c in classes}
    vocab = len(idf)

    def probs(text):
        x = weights(text) if text is not None else {}
        scores = {c: prior[c] + sum(v * math.log((w_ct[(c, t)] + 1) / (w_c[c] + vocab)) for t, v in x.items())
                  for c in classes}
        m = max(scores.values())
        z = sum(math.exp(s - m) for s in scores.values())
        return {c: math.exp(s - m) / z for c, s in scores.items()}

    return weights, probs, classes, train


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_df(spark, [dict(description=d, category=c, amount=-1 if i % 3 else 2,
                                  dismissed="groceries, Dining" if i == 10 else None)
                             for i, (d, c) in enumerate(ROWS)])


def test_features_match(spark, ledger):
    weights, _, _, train = _python_model()
    got = {(r["seq"], r["term"]): r["weight"] for r in nb.tfidf_features(ledger)[0].collect()}
    want = {(seq, t): v for seq, d, _ in train for t, v in weights(d).items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_predictions_match(spark, ledger):
    _, probs, classes, _ = _python_model()
    model = nb.classifier_train(ledger)
    got = {r["seq"]: (r["category"], r["confidence"]) for r in nb.classifier_predict(ledger, model).collect()}
    for i, (d, _) in enumerate(ROWS, start=1):
        p = probs(d)
        best = max(classes, key=lambda c: (p[c], -classes.index(c)))
        assert got[i][0] == best
        assert abs(got[i][1] - round(p[best], 2)) < 1e-9


def test_terms_outside_the_matrix_count_the_same(spark, ledger, monkeypatch, tmp_path):
    model = nb.classifier_train(ledger).save(str(tmp_path))
    whole = sorted(map(tuple, nb.classifier_predict(ledger, model).collect()))
    monkeypatch.setattr(nb, "SHARED_TERMS", 2)
    found = nb.classifier_predict(ledger, model)
    assert sorted(map(tuple, found.collect())) == whole
    # No description is joined with the values of every class.
    assert "NestedLoop" not in found._jdf.queryExecution().sparkPlan().toString()


def test_only_classes_are_broadcast_to_the_model(spark, ledger, tmp_path):
    """The term tables are small as files and large in memory."""
    model = nb.classifier_train(ledger)
    table = nb.model_table(model)._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[category#\d+\], \[category#\d+\], Inner, BuildLeft", table)
    plan = nb.next_best_category(ledger, model.save(str(tmp_path)))._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[term#", plan)
    assert not re.search(r"BroadcastHashJoin \[term#\d+\], \[term#\d+\], Inner", plan)


def test_repeated_descriptions_count_each_time(spark):
    rows = [("corner cafe", "Dining")] * 3 + [("corner cafe", "Travel"), ("city bus", "Travel"), ("city bus", "Travel")]
    model = nb.classifier_train(ledger_df(spark, [dict(description=d, category=c, amount=-1) for d, c in rows]))
    # Three terms a description, and a description's terms weigh the same.
    weight = {("Dining", "cafe"): 3 / 3 ** .5, ("Travel", "cafe"): 1 / 3 ** .5, ("Travel", "city bus"): 2 / 3 ** .5}
    total = {"Dining": 3 * 3 / 3 ** .5, "Travel": 3 * 3 / 3 ** .5}
    got = {(r["category"], r["term"]): r["log_likelihood"] for r in model.likelihoods.collect()}
    assert len(got) == 9
    for (c, t), w in weight.items():
        assert abs(got[c, t] - math.log((w + 1) / (total[c] + 6))) < 1e-9
    assert {r["category"]: round(r["log_prior"], 9) for r in model.classes.collect()} == dict.fromkeys(total, round(math.log(.5), 9))


def test_next_best_skips_dismissed(spark, ledger):
    _, probs, classes, _ = _python_model()
    model = nb.classifier_train(ledger)
    got = {r["seq"]: (r["suggestion"], r["confidence"]) for r in nb.next_best_category(ledger, model).collect()}
    assert set(got) == {11, 12, 13, 15}
    p = probs("GREEN VALLEY OUTLET")
    left = [c for c in classes if c.lower() not in ("groceries", "dining")]
    best = max(left, key=lambda c: (p[c], -classes.index(c)))
    want = (best, round(p[best], 2)) if p[best] >= 0.05 else ("Uncategorized", 0.0)
    assert got[11] == want


def test_no_model_below_five_rows(spark):
    small = ledger_df(spark, [dict(description=f"SHOP {i}", category="Shopping", amount=-1) for i in range(4)])
    model = nb.classifier_train(small)
    assert model.classes.count() == 0
    assert {tuple(r)[1:] for r in nb.classifier_predict(small, model).collect()} == {("Uncategorized", 0.0)}


def test_backtest_laws(spark):
    """Counts add up, and what is predicted does not depend on the tested labels."""
    day = dt.date(2025, 1, 1)
    past = [dict(description=d, category=c, amount=-1, txn_date=day - dt.timedelta(days=i + 1))
            for i, (d, c) in enumerate([("corner cafe", "Dining"), ("harbour cafe", "Dining"), ("city bus", "Travel"),
                                        ("night bus", "Travel"), ("corner cafe", "Dining"), ("old bus", "Travel")])]
    later = [("corner cafe", "Dining"), ("night bus", "Dining"), ("city bus", "Travel"), ("new cafe", "Pets")]

    def scores(labels, rows=past):
        ledger = ledger_df(spark, rows + [dict(description=d, category=c, amount=-1, txn_date=day) for d, c in labels]
                           + [dict(description="undated", category="Pets", amount=-1)])
        train, tested = nb.backtest_rows(ledger, "2025-01-01")
        return {r["category"]: tuple(r)[1:] for r in nb.backtest_scores(tested, nb.classifier_train(train)).collect()}

    assert scores(later) == {"Dining": (2, 2, 1, 0.5, 0.5), "Travel": (1, 2, 1, 0.5, 1.0), "Pets": (1, 0, 0, None, 0.0)}
    changed = scores([(d, "Hobby") for d, _ in later])
    assert {c: r[1] for c, r in changed.items()} == {"Dining": 2, "Travel": 2, "Hobby": 0}
    # Too few rows for a model.
    assert scores(later, past[:2]) == {"Uncategorized": (0, 4, 0, 0.0, None), "Dining": (2, 0, 0, None, 0.0),
                                       "Travel": (1, 0, 0, None, 0.0), "Pets": (1, 0, 0, None, 0.0)}


def test_texts_count_their_own_terms(spark, ledger):
    texts = ledger.select("seq", "description").union(spark.createDataFrame([(99, "to be or not to be")]))
    counted = nb.text_terms(texts, "seq")
    assert "Aggregate" not in counted._jdf.queryExecution().sparkPlan().toString()
    found = {(r["seq"], r["term"]): r["tf"] for r in counted.collect()}
    assert found == {(seq, t): n for seq, text in texts.collect() for t, n in Counter(_terms(text or "")).items()}


def test_tested_rows_are_not_joined_with_their_predictions(spark, ledger):
    """The stored category goes along while a row is predicted."""
    model = nb.classifier_train(ledger)
    plan = nb.backtest_scores(ledger, model)._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(r"Join \[seq#", plan)
    kept = nb.classifier_predict(ledger, model, "txn_id", "description").collect()
    assert {(r["txn_id"], r["description"]) for r in kept} == {(f"t{i}", d) for i, (d, _) in enumerate(ROWS, start=1)}


def test_rows_of_a_task_do_not_grow_with_the_terms(spark, ledger, monkeypatch):
    def predicted():
        return sorted(map(tuple, nb.classifier_predict(ledger, nb.classifier_train(ledger)).collect()))

    usual = predicted()
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    terms = spark.range(100)
    assert session.dealt_by(terms, 100, "id").rdd.getNumPartitions() == 50
    assert session.dealt_by(terms, 2, "id") is terms
    dealt = []
    monkeypatch.setattr(nb, "dealt_by", lambda df, rows, *keys: dealt.append((keys, rows)) or session.dealt_by(df, rows, *keys))
    assert predicted() == usual
    assert [keys for keys, _ in dealt] == [("term",), ("text",), ("term",), ("description",)]
    assert min(rows for _, rows in dealt) > 16
