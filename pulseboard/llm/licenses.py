"""License notices in texts: fixed phrases, and an exact set-similarity join with templates.

A passage matches a template if it is hardly longer, holds at least ``threshold`` of the
template's distinct words, and names the same license. Notices are often wrapped, so a
passage can run over line breaks.

Texts that can hold such a passage are searched by their sets of words. With the words of
every template in order of their frequency in the corpus, rarest first, such a text must
hold one of the first few words (prefix filter) and have enough words left from the first
shared one on (positional filter). Only in texts that pass are passages compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening lines of common license notices.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
]
#: Words that tell licenses apart. A passage must hold all of them that its template has.
NAMES = ["mit", "apache", "gnu", "mozilla", "creative", "attribution", "cc", "2", "3"]
#: Words that turn a notice into that of another license, if its template doesn't have them.
#: A passage must hold those that its template has.
VARIANTS = [
    "affero", "lesser", "library", "organization", "nc", "nd", "sa",
    "noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "sharealike", "alike",
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def words_of(template: str) -> list[str]:
    return re.findall(f"[^{NO_WORD}]+", template.lower())


def spaced(text: Column) -> Column:
    """The text's words in lower case with one space before and after each."""
    between = F.regexp_replace(F.translate(text, UPPER, LOWER), f"[{NO_WORD}]+", " ")
    return F.concat(F.lit(" "), F.trim(between), F.lit(" "))


def n_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> Column:
    """How often the phrase stands in the words, and the first and last word it starts at."""
    mark = f" {phrase} "
    apart = F.replace(words, F.lit(" "), F.lit("  "))
    wide = mark.replace(" ", "  ")[1:-1]
    n = (F.octet_length(apart) - F.octet_length(F.replace(apart, F.lit(wide), F.lit("")))) / len(wide)
    after = n_spaces(F.substring_index(words, mark, -1))
    return F.when(F.contains(words, F.lit(mark)), F.struct(
        n.cast("long").alias("n"),
        n_spaces(F.substring_index(words, mark, 1)).cast("long").alias("first"),
        (n_spaces(words) - 1 - after - len(phrase.split())).cast("long").alias("last"),
    ))


def template_matches(
    spark: SparkSession, docs: DataFrame, templates: list[tuple[str, str]], threshold: float, slack: int = 4
) -> DataFrame:
    """doc_id, label and containment of every passage that matches a template.

    Passages have up to ``slack`` words more than the template.
    """
    sets = [(i, label, words_of(text)) for i, (label, text) in enumerate(templates)]
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for *_, words in sets for w in words})))
    known = docs.select("doc_id", spaced(F.col("text")).alias("text")).select(
        "doc_id", "text", F.array_intersect(F.split("text", " "), vocabulary).alias("known")
    )
    # The templates bound the vocabulary, and so this list.
    seen = {r["word"]: r["count"] for r in known.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    prefixes, whole = [], []
    for i, label, text in sets:
        words = sorted(set(text), key=lambda w: (seen.get(w, 0), w))
        least = -int(-threshold * len(words) // 1)
        others = f" (?:{'|'.join(w for w in VARIANTS if w not in words)})(?= )"
        whole.append((i, label, words, least, len(text) + slack, [w for w in NAMES + VARIANTS if w in words], others))
        prefixes += [(word, place, i) for place, word in enumerate(words[: len(words) - least + 1])]
    prefix = F.broadcast(spark.createDataFrame(prefixes, "word string, place int, template int"))
    full = F.broadcast(spark.createDataFrame(
        whole, "template int, label string, template_words array<string>, least int, span int, names array<string>, others string"
    ))
    rare = F.array(*(F.lit(w) for w in sorted({word for word, *_ in prefixes})))
    first_shared = F.col("place") == F.array_position("in_order", True) - 1
    candidates = (
        known.withColumn("word", F.explode(F.array_intersect("known", rare)))
        .join(prefix, "word")
        .join(full, "template")
        .filter("size(known) >= least and size(template_words) - place >= least and size(array_except(names, known)) = 0")
        .withColumn("in_order", F.transform("template_words", lambda w: F.array_contains("known", w)))
        .filter(first_shared)  # each text and template once
        .filter(F.size(F.filter("in_order", lambda x: x)) >= F.col("least"))
    )
    # The template's words in the text, with their places. No passage reaches over a variant's word.
    placed = F.filter(
        F.transform(F.split("part", " "), lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
        lambda p: F.array_contains("template_words", p["word"]),
    )
    passages = F.transform("placed", lambda p, i: F.array_distinct(F.transform(
        F.filter(F.slice("placed", i + 1, F.col("span")), lambda q: q["at"] < p["at"] + F.col("span")), lambda q: q["word"]
    )))
    named = F.filter(passages, lambda words: (F.size(words) >= F.col("least")) & (F.size(F.array_except("names", words)) == 0))
    return (
        candidates.withColumn("part", F.explode(F.split("text", F.col("others"))))
        .withColumn("placed", placed)
        .withColumn("passage", F.explode(named))
        .select("doc_id", "label", (F.size("passage") / F.size("template_words")).alias("containment"))
    )


def license_scan(
    spark: SparkSession,
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: list[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """The license notices of every text.

    Returns doc_id, n_words, n_base (places where a phrase of ``phrases`` stands),
    first_word and last_word (its smallest and largest start, in words from 0),
    base_labels, labels (with those of matching ``templates``), and score: 1 with a
    phrase, else the largest share of a template's words in a passage, 0 without a match.
    Labels are distinct, sorted and comma-joined, empty without any. A null text has no
    words. Every row gives one row, those with a repeated or null doc_id too, and no rows
    give none; other columns are left out.
    """
    phrases = PHRASES if phrases is None else phrases
    text = F.coalesce("text", F.lit(""))
    row = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(text))  # ids may be missing or stand on several texts
    docs = docs.select("doc_id", text.alias("text"), row.alias("row"))
    keyed = docs.select(F.col("row").alias("doc_id"), "text")
    found = template_matches(spark, keyed, TEMPLATES if templates is None else templates, threshold).groupBy(F.col("doc_id").alias("row")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment")
    )
    words = docs.select("doc_id", "row", spaced(F.col("text")).alias("words"))
    named = F.array_compact(F.array(*(
        F.when(F.col(f"_{i}").isNotNull(), F.lit(label)) for i, label in enumerate(phrases.values())
    )))
    places = [F.col(f"_{i}") for i in range(len(phrases))]
    base = words.select(
        "doc_id", "row",
        F.when(F.col("words") == "  ", 0).otherwise(n_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        *(phrase_places(F.col("words"), phrase).alias(f"_{i}") for i, phrase in enumerate(phrases)),
    ).select(
        "doc_id", "row", "n_words",
        sum((F.coalesce(p["n"], F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*(p["first"] for p in places))).alias("first_word"),
        F.array_max(F.array(*(p["last"] for p in places))).alias("last_word"),
        F.array_sort(F.array_distinct(named)).alias("base"),
    )
    both = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return base.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
