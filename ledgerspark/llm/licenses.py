"""Licence notices in documents."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Wordings of common licence notices, by licence. A whole licence text is found by the sentence that only it has.
TEMPLATES = {
    "AGPL-3.0": ["it under the terms of the GNU Affero General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version"],
    "all-rights-reserved": ["All rights reserved."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright to this work."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
MIN_DICE = 0.85


def normal_words(text: Column) -> Column:
    """Lower-case letters and digits, word by word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def anchors(templates: dict[str, list[str]], min_dice: float) -> list[tuple]:
    """(pair, license, template, size, offset) for the word pairs of each
    wording of which every match has at least one: those with the longest
    words. ``template`` is the distinct pairs, ``size`` the number of all,
    ``offset`` the pair's place among them."""
    rows = []
    for name, text in ((name, text) for name, texts in templates.items() for text in texts):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        distinct = sorted(set(pairs), key=lambda p: (-max(map(len, p.split())), p))
        # With this coefficient a passage shares at least so many of the pairs.
        shared = max(1, math.ceil(min_dice * len(distinct) / (2 - min_dice)))
        needed = set(distinct[:len(distinct) - shared + 1])
        rows += [(p, name, distinct, len(pairs), at) for at, p in enumerate(pairs) if p in needed]
    return rows


def license_notices(docs: DataFrame, templates: dict[str, list[str]], min_dice: float = MIN_DICE) -> DataFrame:
    """(doc_id, text_hash, line_no, word_no, license, dice): passages that
    carry a notice, with the line and the word of the text that they begin at.

    Around every anchor found in a document, as many words as the wording has
    are compared with it, across line ends, unless they hold too few or too
    many distinct pairs for the coefficient. Of passages that overlap the
    best stays, the first licence by name in a tie.
    """
    rows = anchors(templates, min_dice)
    known = docs.sparkSession.createDataFrame(
        rows, "pair string, license string, template array<string>, size int, offset int")
    # Looking only at word beginnings keeps the many alternatives cheap.
    rare = "(?iu)(?<![a-z])(?:" + "|".join(sorted({max(r[0].split(), key=len) for r in rows})) + ")"
    words = F.flatten(F.transform(F.split("text", "\n", -1), lambda line, i: F.transform(
        normal_words(line), lambda w: F.struct(w.alias("word"), i.alias("line_no")))))
    count = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", F.lit(1), count), F.slice("words", F.lit(2), count), lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line_no"].alias("line_no")))
    # Only the surroundings of anchors go on, never a long text once for each of them.
    reach = max(r[3] for r in rows)
    places = F.filter(F.transform("pairs", lambda p, i: F.when(p["pair"].isin(*{r[0] for r in rows}), i)), F.isnotnull)
    first = F.greatest(F.col("at") - reach, F.lit(0))
    near = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.get("pairs", at)["pair"].alias("pair"),
        F.slice("pairs", F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around")))
    begin = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    end = F.col("at") - F.col("offset") + F.col("size")
    m, n = F.size("template"), F.size("passage")
    hits = (docs.where(F.col("text").rlike(rare))
            .select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
            .select("doc_id", "text_hash", pairs.alias("pairs")).select("doc_id", "text_hash", F.inline(near))
            .join(F.broadcast(known), "pair")
            .select("doc_id", "text_hash", "license", "template", begin.alias("begin"), end.alias("end"),
                    F.get("around", begin - first)["line_no"].alias("line_no"),
                    F.array_distinct(F.slice("around", begin - first + 1, end - begin)["pair"]).alias("passage"))
            .where(n.between(F.ceil(m * min_dice / (2 - min_dice)), F.floor(m * (2 - min_dice) / min_dice)))
            .withColumn("dice", 2 * F.size(F.array_intersect("passage", "template")) / (m + n))
            .where(F.col("dice") >= min_dice).drop("passage", "template"))
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end", "license")
    # The last pair of a passage ends with the word at ``end``.
    apart = F.coalesce(F.col("begin") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    best = F.struct(-F.col("dice"), "license", "begin")
    return (hits.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_order))
            .groupBy("doc_id", "text_hash", "place")
            .agg(F.min_by("line_no", best).alias("line_no"), F.min_by("begin", best).alias("word_no"),
                 F.min_by("license", best).alias("license"), F.max("dice").alias("dice")).drop("place"))


def license_scan(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                 min_dice: float = MIN_DICE) -> DataFrame:
    """Licence notices of every document.

    Returns (doc_id, license, notices) per row of ``docs``: ``notices`` lists
    the notices in order, as (line_no, word_no, license, dice), and ``license`` is the
    licence of the first, null if there is none. A notice may share its line
    with other text or run over several lines; case, punctuation and white
    space do not matter. Null and empty texts have no notice, repeated rows
    have the same, and other columns are not looked at. ``templates`` maps
    licence names to wordings of two words or more.
    """
    found = (license_notices(docs, templates or TEMPLATES, min_dice).groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "word_no", "license", "dice"))).alias("notices"))
             .withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"}))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["of_doc"]) & (rows["text_hash"] == found["of_text"]), "left")
            .select("doc_id", F.get("notices", F.lit(0))["license"].alias("license"),
                    F.coalesce("notices", F.array()).alias("notices")))
