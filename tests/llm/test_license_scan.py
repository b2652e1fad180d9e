"""Licence notices against a plain search for phrases, and on reworded notices."""

from __future__ import annotations

import random
import re

from aeris.llm import license_scan

DOCS = "doc_id long, text string, found string, word int"
BASE = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(1)
    words = "cc by CC-BY general Public LICENSE all rights reserved é梦 the of x1 _ . \n \x00".split(" ")
    texts = [None, "", "cc", "by cc", "CC\nBY", "cc", "BY 4.0", "All rights", "reserved", "ccby", "Écc by", "cc by cc by", "cc by cc by"]
    texts += [draw.choice([" ", "-"]).join(draw.choice(words) for _ in range(draw.randint(0, 80))) for _ in range(400)]
    texts.append("general public license " * 30_000)  # a very long text
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = {r.doc_id: r for r in license_scan.scan(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = sorted((label, k) for label, p in BASE.items() for k in range(len(split)) if split[k : k + len(p)] == p)
        assert (rows[i].n_words, sorted((p.label, p.word) for p in rows[i].found if p.phrase)) == (len(split), expected), repr(text)


def test_notices_are_found_and_loose_words_are_not(spark):
    texts = [
        "Intro. Released under the MIT License.",
        "Permission is hereby granted, free of charge, to anybody who gets a copy of the software",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
        "He came mit Freude; a driving license under version 2.0 of the apache gnu",
        "The license: MIT. Use in binary forms.",
    ] + ["the use of a version under to is"] * 20
    docs = spark.createDataFrame([(i, t, "f", 1) for i, t in enumerate(texts)], DOCS)
    labels = {r.doc_id: {p.label for p in r.found} for r in license_scan.scan(docs).collect()}
    assert [labels[i] for i in range(6)] == [{"mit"}, {"mit"}, {"gpl", "gpl-3.0"}, {"apache-2.0", "cc-by", "cc-by-nc"}, set(), set()]
    assert license_scan.scan(docs.limit(0)).count() == 0
