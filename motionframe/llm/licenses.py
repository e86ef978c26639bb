"""Licence notices in documents: an exact set-similarity join of runs of words with notice templates.

A notice may be wrapped over lines and stand among comment marks, so the words of the whole text
count. The blocks are its runs of words, each a quarter longer than the template. A block matches
when it holds at least four fifths of the template's distinct words. All such blocks are found:

* Prefix: with the template's words in order of their count in the corpus, rare ones first, a match
  holds one of the first fifth and one more. Only stretches with such a word meet the template, each
  once, at the first word that they share.
* Length: a stretch with too few of the template's words is left out.
* Position: a run is counted only if enough of the template's words follow its first one closely.

Templates of one family resemble each other. Where several match around the same first telling word,
the one with the most telling words from there on counts; they choose between matches and reject none.

Apart from that, phrases that name a licence are found wherever their words stand in a row.

Words are runs of letters, digits and other characters beyond ASCII. Null texts count as empty.
Rows equal in doc_id and text each get the same result. Very long texts are cut into stretches that
overlap by the longest run, so that no row grows with a text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionframe.llm.common import let, saved

CONTAINMENT = 0.8
SPLIT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: (family, label, telling words, notice). Notices that a phrase above always finds need no template.
TEMPLATES = (
    ("mit", "mit", "permission hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("gpl", "gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "lgpl", "gnu lesser general public license", "this library is licensed under the gnu lesser general public license version 3"),
    ("mpl", "mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "bsd", "redistribution source binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc", "cc-by", "cc by", "licensed under cc by 4 0"),
    ("cc", "cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc", "cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc", "cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Template words in one stretch of a text, beside the overlap.
STRETCH = 256


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, UPPER, UPPER.lower()), SPLIT), lambda w: w != "")


def _phrase_places(w: Column) -> Column:
    """Array of (at, label) for each place where a phrase starts, in text order."""

    def label(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, phrase in PHRASES.items():
            first, *rest = phrase.split()
            here = word == first
            for ahead, other in enumerate(rest, 1):
                here = here & F.coalesce(F.get(w, i + ahead) == other, F.lit(False))
            found = F.when(here, F.lit(name)).otherwise(found)
        return F.struct(i.cast("long").alias("at"), found.alias("label"))

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    # Texts without the word that all phrases hold are settled by one search.
    places = F.filter(F.transform(w, label), lambda x: x["label"].isNotNull())
    return F.when(F.array_contains(w, "license"), places).otherwise(none)


def _least(n: int) -> int:
    return math.ceil(CONTAINMENT * n - 1e-9)


def scanned_words(docs: DataFrame, templates: tuple[tuple[str, str, str, str], ...] = TEMPLATES) -> DataFrame:
    """doc_id, unit, n_words, phrase places, and place and word of every template word, per document."""
    vocabulary = sorted({w for *_, notice in templates for w in notice.split()})

    def found(w: Column) -> Column:
        marked = F.transform(w, lambda x, i: F.when(x.isin(vocabulary), F.struct(i.alias("at"), x.alias("word"))))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _phrase_places(w).alias("places"),
            F.filter(marked, lambda m: m.isNotNull()).alias("hits"),
        )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("unit"), let(_words(text), found).alias("found"))
    return saved(rows.select("doc_id", "unit", "found.*"), "license-words")


def matching_blocks(scanned: DataFrame, templates: tuple[tuple[str, str, str, str], ...] = TEMPLATES) -> DataFrame:
    """unit, template (its number), start and common words of every block that matches, with its telling words."""
    counts = scanned.select(F.explode("hits.word").alias("word")).groupBy("word").count()
    corpus = {r["word"]: r["count"] for r in counts.collect()}  # at most the words of the templates
    index, longest = [], 0
    for number, (_, _, telling, notice) in enumerate(templates):
        words = sorted(set(notice.split()), key=lambda w: (corpus.get(w, 0), w))
        n, length = len(words), math.ceil(len(notice.split()) / CONTAINMENT)
        longest = max(longest, length)
        for rank in range(n - _least(n) + 1):
            index.append((words[rank], number, words[:rank], words, telling.split(), _least(n), length))
    known = scanned.sparkSession.createDataFrame(
        index,
        "first string, template int, rarer array<string>, words array<string>, telling array<string>, least int, length int",
    )
    prefixes = sorted({first for first, *_ in index})

    cuts = F.sequence(F.lit(0), F.size("hits") - 1, F.lit(STRETCH))
    stretches = scanned.where(F.size("hits") > 0).select(
        "unit", F.explode(F.transform(cuts, lambda c: F.slice("hits", c + 1, F.lit(STRETCH + longest)))).alias("hits")
    )
    firsts = F.filter(F.array_distinct("hits.word"), lambda w: w.isin(prefixes))
    pairs = (
        stretches.select("unit", "hits", F.explode(firsts).alias("first"))
        .join(F.broadcast(known), "first")
        .where(~F.arrays_overlap("rarer", "hits.word"))
        .where(F.size(F.array_intersect("words", "hits.word")) >= F.col("least"))
        .withColumn("own", F.filter("hits", lambda h: F.array_contains("words", h["word"])))
    )

    def block(hit: Column, i: Column) -> Column:
        end = hit["at"] + F.col("length")
        near = F.get("own", i + F.col("least") - 1)["at"] < end
        run = F.filter(F.slice("own", i + 1, F.col("length")), lambda h: h["at"] < end)
        return F.when(near, F.struct(hit["at"].alias("start"), run.alias("run")))

    blocks = pairs.select(
        "unit", "template", "telling", "least",
        F.explode(F.filter(F.transform("own", block), lambda b: b.isNotNull())).alias("block"),
    )
    common = F.size(F.array_distinct("block.run.word"))
    anchor = F.get(F.filter("block.run", lambda h: h["word"] == F.get("telling", F.lit(0))), F.lit(0))["at"]
    after = F.filter("block.run", lambda h: h["at"] >= F.col("at"))["word"]
    told = F.size(F.array_intersect("telling", after))
    return blocks.where(common >= F.col("least")).withColumn("at", F.coalesce(anchor, "block.start")).select(
        "unit",
        "template",
        F.col("block.start").alias("start"),
        common.alias("common"),
        "at",
        F.when(told == F.size("telling"), told).otherwise(0).alias("told"),
    )


def license_report(docs: DataFrame, templates: tuple[tuple[str, str, str, str], ...] = TEMPLATES) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score per document.

    Base columns are about the phrases: places, and their least and largest start in words from
    0. ``labels`` adds those of matching templates. The score is the best containment, 1 where
    a phrase was found and 0 where nothing was. Documents without a find have empty labels.
    """
    scanned = scanned_words(docs, templates)
    names = docs.sparkSession.createDataFrame(
        [(i, family, label, len(set(notice.split()))) for i, (family, label, _, notice) in enumerate(templates)],
        "template int, family string, label string, n int",
    )
    match = F.struct("told", (F.col("common") / F.col("n")).alias("score"), "n", "label")
    best = (
        matching_blocks(scanned, templates).join(F.broadcast(names), "template")
        .groupBy("unit", "at", "family").agg(F.max(match).alias("match"))
    )
    by_text = best.groupBy("unit").agg(F.collect_set("match.label").alias("more"), F.max("match.score").alias("best"))
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return scanned.join(by_text, "unit", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0))["at"].alias("first_word"),
        F.get("places", F.size("places") - 1)["at"].alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
