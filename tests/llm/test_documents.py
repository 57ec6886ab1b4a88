"""Document operators on small tables built here; all texts are made up."""

import random
import re

import pytest
import xxhash

from ledgerspark.llm import decontamination, language, licenses, line_dedup, mixing, repetition, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, bits string, lines string"


def documents(spark, rows):
    """Rows (doc_id, text, lang, source) with two extra columns whose names
    the operators use inside."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y") for r in rows], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "one two three"), (None, None), (4, "word"), (4, "word"),
       (5, "long " * 30_000), (6, "Über 9 \U0001f600")]


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, line_dedup.remove_repeated_lines, licenses.license_scan, language.identify_languages,
    mixing.mix, repetition.repetition,
    lambda d: decontamination.contamination(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: toxicity.toxicity(d, d.selectExpr("doc_id", "cast(null as int) toxic")),
])
def test_odd_and_missing_rows(spark, operator):
    assert operator(documents(spark, ODD)).count() == len(ODD)
    assert operator(documents(spark, [])).count() == 0


def test_fingerprint_matches_plain_computation():
    text = "The cat SAT on\tthe Élan mat the cat sat"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint("Two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_join_all_close_fingerprints(spark, monkeypatch, max_bits):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", 8)
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    for v in [*list(values)[:20], *[centre] * 60]:  # few and many close neighbours
        values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r["a"], r["b"]) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long"),
                                                     max_bits).collect()}
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}

    def groups(edges):
        low = {v: v for v in signed}
        for _ in signed:
            before = dict(low)
            for a, b in edges:
                low[a] = low[b] = min(low[a], low[b])
            if low == before:
                return low

    assert found <= close
    assert groups(found) == groups(close)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b = sentence(rng, 40), sentence(rng, 40)
    docs = documents(spark, [(3, a), (1, a.upper()), (2, b), (7, a), (1, a.upper()), (None, a)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2]


def test_repeated_passages_leave_with_offsets(spark):
    rng = random.Random(2)
    passage, own, short = sentence(rng, 40), sentence(rng, 40), "All the best"
    docs = documents(spark, [(1, f"{passage}\n{short}"), (2, f"{own}\n{passage.upper()}  \n{short}\nend"), (3, passage)])
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    original = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert rows[1]["text"] == original[1] and rows[3]["text"] == ""
    assert rows[2]["text"] == f"{own}\nend"
    for i, r in rows.items():
        assert "".join(original[i][s["start"]:s["end"]] for s in r["spans"]) == r["text"]
    assert [r["doc_id"] for r in line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()] == [1, 2]


def test_repeated_passages_equal_a_sequential_pass(spark):
    """Documents made from a few sentences, in order, each with its own words in between."""
    rng = random.Random(12)
    pool = [sentence(rng, rng.randint(3, 25)) + rng.choice([".", ",", "!\n", ";", "\n"]) for _ in range(25)]
    rows = [(i, " ".join(rng.choice(pool) if rng.random() < 0.7 else sentence(rng, 6) + "." for _ in range(rng.randint(1, 12))))
            for i in range(80)] + [(None, pool[0] * 12), (90, None), (91, "")]
    seen, expected = set(), {}
    for i, text in rows[:80]:
        units = re.split(r"(?<=\n)|(?<=[.,!;])(?=\s)", text)
        old = []
        for unit in units:
            key = " ".join(unit.lower().split())
            old.append(None if not key else key in seen)
            seen.add(key)
        kept, run = "", []
        for unit, repeated in [*zip(units, old), ("", False)]:
            if repeated is False:
                kept += "".join(u for u, r in run if r is None or sum(len(x.split()) for x, _ in run) < 30) + unit
                run = []
            else:
                run.append((unit, repeated))
        expected[i] = kept
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert {i: found[i] for i in expected} == expected
    assert sum(expected[i] != text for i, text in rows[:80]) > 20
    assert found[90] is None and found[91] == ""


def test_licence_notices(spark):
    bsd = licenses.TEMPLATES["BSD-3-Clause"][0]
    docs = documents(spark, [
        (1, "intro\nreleased under the  MIT license\nbye"), (2, "The licensed driver left early."),
        (3, "Licensed under CC BY-NC 4.0."), (4, "All rights reserved"), (5, "Copyright 2024 Acme. All rights reserved."),
        (6, "x\n * " + bsd.replace("without modification", "without\n * modification")),
        (7, f"A tool. {licenses.TEMPLATES['MIT'][1]} and associated documentation files, to deal in it without restriction."),
        (8, "All rights reserved. Released under the MIT License.\nThis work is licensed under the GNU General Public "
            "License, version 2. Bye."), (9, None), (10, "")])
    found = {r["doc_id"]: [(n["line_no"], n["license"]) for n in r["notices"]] for r in licenses.license_scan(docs).collect()}
    assert found == {1: [(1, "MIT")], 2: [], 3: [(0, "CC-BY-NC-4.0")], 4: [(0, "all-rights-reserved")],
                     5: [(0, "all-rights-reserved")], 6: [(1, "BSD-3-Clause")], 7: [(0, "MIT")],
                     8: [(0, "all-rights-reserved"), (0, "MIT"), (1, "GPL-2.0")], 9: [], 10: []}


def test_licence_notices_equal_a_search_at_every_word(spark):
    """Wordings with up to one changed word among other text, against a comparison at every position."""
    rng = random.Random(13)
    texts = {}
    for i, (name, wording) in enumerate((n, w) for n, ws in licenses.TEMPLATES.items() for w in ws):
        words = wording.split()
        if len(words) > 12 and i % 2:
            words[rng.randrange(len(words))] = "other"
        texts[i] = f"{sentence(rng, rng.randint(0, 9))}\n{' '.join(words)} {sentence(rng, 5)}"

    def pairs(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(words, words[1:]))

    expected = {}
    for i, text in texts.items():
        mine, best = pairs(text), []
        for name, wording in ((n, w) for n, ws in licenses.TEMPLATES.items() for w in ws):
            wanted = pairs(wording)
            for at in range(len(mine)):
                part = set(mine[at:at + len(wanted)])
                best.append((-2 * len(part & set(wanted)) / (len(part) + len(set(wanted))), name))
        expected[i] = min(best)[1] if -min(best)[0] >= licenses.MIN_DICE else None
    found = {r["doc_id"]: r["license"] for r in licenses.license_scan(documents(spark, list(texts.items()))).collect()}
    assert found == expected and sum(v is not None for v in expected.values()) > 15


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(3)
    item = [sentence(rng, 1) for _ in range(24)]
    changed = [w if i % 9 != 5 else "other" for i, w in enumerate(item)]
    around = [sentence(rng, 40) for _ in range(4)]
    docs = documents(spark, [(1, f"{around[0]} {' '.join(item).upper()}, {around[1]}"),
                             (2, f"{around[2]}\n{', '.join(changed)}"), (3, around[3]), (4, " ".join(item[:6]))])
    benchmark = spark.createDataFrame([(None, " ".join(item)), (2, None), (3, "not there")], "item_id long, text string")
    found = {r["doc_id"]: r["contaminated"] for r in decontamination.contamination(docs, benchmark).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False}
    assert sorted(r["doc_id"] for r in decontamination.remove_contaminated(docs, benchmark).collect()) == [3, 4]


def test_benchmark_passage_after_similar_phrases(spark):
    """A phrase that shares a seed with the item must not hide the item itself further on."""
    item = "one two three four five six seven eight"
    near = "one two other four five other seven eight"
    filler = "a b c d"
    texts = {1: f"{near} {filler} {item}", 2: f"{near} {filler} {near}", 3: f"{item} {filler} {near}"}
    found = decontamination.contamination(documents(spark, list(texts.items())),
                                          spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["contaminated"] for r in found} == {1: True, 2: False, 3: True}


def test_short_benchmark_items_match_word_for_word(spark):
    texts = {1: "So: who wrote\nHamlet?", 2: "who never wrote hamlet", 3: "Hamlet", 4: None, 5: "who wrote", 6: "The end is near now"}
    benchmark = spark.createDataFrame([(None, "Who wrote Hamlet?"), (None, "the end is near"), (7, "?!")],
                                      "item_id long, text string")
    found = decontamination.contamination(documents(spark, list(texts.items())), benchmark).collect()
    assert {r["doc_id"] for r in found if r["contaminated"]} == {1, 6}


def test_benchmark_passages_at_every_position(spark):
    """Short items at any distance from the start, and items with up to a fifth of their words replaced."""
    rng = random.Random(8)
    items = {n: sentence(rng, n).split() for n in (8, 9, 10, 15, 20, 25)}
    texts = [f"{sentence(rng, 12 + shift)} {' '.join(items[n])} {sentence(rng, 9)}" for n in (8, 9, 10) for shift in range(4)]
    for n in items:
        for _ in range(20):
            replaced = rng.sample(range(n), n // 5)
            texts.append(f"{sentence(rng, 11)} {' '.join('other' if i in replaced else w for i, w in enumerate(items[n]))}")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.contamination(documents(spark, [*enumerate(texts), (999, sentence(rng, 60))]), benchmark).collect()
    assert [r["doc_id"] for r in found if not r["contaminated"]] == [999]


def water_level(sizes, weights, cap):
    """Targets by bisection of the common level."""
    total, low, high = sum(sizes), 0.0, 1e12
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if sum(min(cap * s, w * mid) for s, w in zip(sizes, weights)) < total else (low, mid)
    return [min(cap * s, w * low) for s, w in zip(sizes, weights)]


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    counts = {"a": 3, "b": 400, "c": 60, None: 20}
    docs = documents(spark, [(i, sentence(rng, rng.randint(1, 40)), None, s)
                             for i, s in enumerate(s for s, n in counts.items() for _ in range(n))])
    rows = mixing.mix(docs).collect()
    sizes = [sum(r["size"] for r in rows if r["source"] == s) for s in counts]
    for s, target in zip(counts, water_level(sizes, (5, 2, 1, 5), 3)):
        mine = [r for r in rows if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in mine) == pytest.approx(target, abs=3)
        assert all(r["taken"] <= 3 * r["size"] for r in mine)
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)
    words = {}
    for r in mixing.mixed_texts(docs).collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_repetition_counts_match_windows():
    rng = random.Random(5)
    for _ in range(30):
        words = rng.choices("abc", k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", "\n"]) for w in words)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        n_words, chars, _, dup_lines, repeats, failed, *_ = repetition.measure(text)
        assert (n_words, chars, repeats) == (len(words), len(words), len(repeated))
        assert dup_lines == len(lines) - len(set(lines))
        assert failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_languages_of_held_out_documents(spark):
    rng = random.Random(6)
    alphabets = {"xx": ["ka", "lo", "mi"], "yy": ["tre", "lo", "ung"], "zz": ["жа", "ло"]}
    docs = documents(spark, [(i, " ".join("".join(rng.choices(alphabets[lang], k=3)) for _ in range(20)), lang)
                             for i, lang in enumerate(list(alphabets) * 40)] + [(900, "12 34", "xx"), (901, "½ ²", "xx")])
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()} | {900: "und", 901: "und"}
    rows = language.identify_languages(docs).collect()
    assert all(r["lang_pred"] == truth[r["doc_id"]] and 0 <= r["score"] <= 1 for r in rows)
    assert any(r["held_out"] for r in rows)


def test_toxic_stems_are_learned(spark):
    rng = random.Random(7)
    rows = [(i, f"{sentence(rng, 12)}. you {'zork' + sentence(rng, 1) if i % 4 == 0 else 'are'} {sentence(rng, 12)}")
            for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = toxicity.toxicity(documents(spark, rows), labels).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in found)
    assert toxicity.remove_toxic(documents(spark, rows), labels).count() == 150


def test_rare_insults_are_learned(spark):
    """An insult in 1% of the toxic texts counts; words spread over all texts do not."""
    rng = random.Random(9)
    rows = [(f"{'zork' if i < 12 else 'blarg' if i % 5 == 0 else 'fine'} {sentence(rng, 5)} {rng.choice(['red', 'blue'])}",
             int(i < 12 or i % 5 == 0)) for i in range(6000)]
    learned = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    assert {s.rstrip("$*") for s in learned} - set(toxicity.SEED_INSULTS.split()) == {"zork", "blarg"}


def test_clauses_weigh_more_than_words():
    grammar = toxicity.Grammar({"zork$": 3.0}, toxicity.PRIOR)
    aimed, plain, denied = (grammar.score(t) for t in ("you are a zork", "a zork", "it was not a zork"))
    assert aimed > plain > denied
    assert grammar.score("I will kill you") > grammar.score("I will kill time")


def test_threats_in_other_word_orders():
    """Made-up threats; the target may stand before the verb, and a report after the insult."""
    grammar = toxicity.Grammar({"zork$": 3.0}, toxicity.PRIOR)
    for threat, harmless in (("ich werde dich töten", "ich werde zeit töten"), ("je vais te tuer", "je vais tuer le temps"),
                             ("te voy a matar", "voy a matar el tiempo")):
        assert grammar.score(threat) > 0.5 > grammar.score(harmless)
    assert grammar.score("you kill time") < 0.5
    assert grammar.score("you are a zork, she said") < grammar.score("you are a zork, she thought")


def test_repeated_phrases_fail_below_the_base_rule():
    """A tenth of the text in one long phrase that comes twice passes the base rule but not the longer n-grams."""
    rng = random.Random(14)
    phrase = sentence(rng, 12)
    once, twice = sentence(rng, 150), f"{phrase} {sentence(rng, 130)} {phrase}"
    assert [repetition.measure(t)[5:7] for t in (once, twice)] == [(False, True), (False, False)]
