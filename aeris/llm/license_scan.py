"""Find licence notices in documents with a positional index of their rare words.

A notice is a known text with a key phrase that it must contain. How many documents hold each licence word is
counted first, over the whole corpus. In a document that holds the words of a key phrase, those of the
notice's words that are rarest in the corpus are looked up: each occurrence says where the notice would begin, and
occurrences that agree make a candidate. It counts if the key phrase stands at its place, word for word, and if
enough of the other words stand at theirs, weighted by how rare they are. So a reworded notice is still found, and
words that merely occur together are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.words import running, slices, text_bytes
from aeris.sources.tables import read_table


class Notice(NamedTuple):
    """A licence notice: its label, its text, and the phrase of the text that must stand word for word."""

    label: str
    text: str
    key: str


#: Phrases that count wherever they stand.
PHRASES = (
    Notice("cc-by", "CC BY", "CC BY"),
    Notice("gpl", "General Public License", "General Public License"),
    Notice("reserved", "All rights reserved", "All rights reserved"),
)

#: Opening sentences of common licences, as their authors ask for them to be quoted.
NOTICES = (
    Notice("agpl", "licensed under the GNU Affero General Public License", "GNU Affero General Public License"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "use in source and binary forms"),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY-NC"),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY-SA"),
    Notice("cc0", "released into the public domain under CC0 1.0", "CC0 1.0"),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", "GNU General Public License, version 2"),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee", "for any purpose with or without fee"),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", "GNU Lesser General Public License"),
    Notice("mit", "Released under the MIT License", "MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "Permission is hereby granted, free of charge"),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
)

#: Words of a notice that are looked up in a document, the rarest that it holds, and how many must agree.
LOOKUPS = 4
AGREEING = 2
#: Least share of a notice's words that stand at their places, weighted by rarity.
LEAST_SHARE = 0.5

#: Letters of words: digits, a to z, and every byte of characters beyond ASCII. Only A to Z are folded.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[0x41:0x5B] += 0x20
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOUND = "array<struct<label: string, phrase: boolean, word: long, share: double>>"


def words_of(text: str) -> list[str]:
    """The words of a short text, cut like those of documents."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def split_folded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where those of each text begin and end."""
    data, at = text_bytes(texts)
    data, at = FOLDED[data[at[0] : at[-1]]], at - at[0]
    letter = np.concatenate(([False], LETTERS[data], [False]))
    begins = letter[1:] & ~letter[:-1]
    begins[at] |= letter[1:][at]  # a word ends with its text
    starts = np.flatnonzero(begins[:-1])
    kept = running(LETTERS[data])
    offsets = np.append(kept[starts], kept[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[LETTERS[data]])])
    return words, np.searchsorted(starts, at)


class Scanner:
    """Notices and phrases, indexed by word and position."""

    def __init__(self, notices: tuple[Notice, ...], phrases: tuple[Notice, ...]):
        self.templates = [(n, n in phrases, words_of(n.text), words_of(n.key)) for n in (*phrases, *notices)]
        self.words = pa.array(sorted({w for _, _, text, _ in self.templates for w in text}), pa.large_string())
        self._place = {w: i for i, w in enumerate(self.words.to_pylist())}
        self.rarity = np.ones(len(self.words))

    def known(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The licence word at each place of all texts (or -1), their bounds, and which licence words each text holds."""
        words, bounds = split_folded(texts)
        ids = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        holds = np.zeros((len(texts), len(self.words)), dtype=bool)
        holds[text[ids >= 0], ids[ids >= 0]] = True
        return ids, bounds, holds

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int, float]]]:
        """Words of each text, and every place found: text, place of the first word, number of the template, share of its words."""
        ids, bounds, holds = self.known(texts)
        places = []
        for number, (_, phrase, text, key) in enumerate(self.templates):
            own, needed = (np.array([self._place[w] for w in part]) for part in (text, key))
            files = np.flatnonzero(holds[:, needed].all(axis=1))
            rarest = np.unique(own)[np.argsort(-self.rarity[np.unique(own)], kind="stable")]
            shift = next(k for k in range(len(own)) if np.array_equal(own[k : k + len(needed)], needed))
            for file in files.tolist():
                here = ids[bounds[file] : bounds[file + 1]]
                looked_up = rarest[holds[file, rarest]][: 1 if phrase else LOOKUPS]
                starts = [np.flatnonzero(here == w) - k for w in looked_up for k in np.flatnonzero(own == w)]
                starts, agreeing = np.unique(np.concatenate(starts), return_counts=True)
                starts = starts[agreeing >= min(1 if phrase else AGREEING, len(looked_up))]
                starts = starts[(starts + shift >= 0) & (starts + shift + len(needed) <= len(here))]
                starts = starts[(here[starts[:, None] + shift + np.arange(len(needed))] == needed).all(axis=1)]
                at = starts[:, None] + np.arange(len(own))
                stands = (here[np.clip(at, 0, len(here) - 1)] == own) & (at >= 0) & (at < len(here))
                shares = stands @ self.rarity[own] / self.rarity[own].sum()
                places += [(file, max(int(s), 0), number, float(x)) for s, x in zip(starts, shares, strict=True) if x >= LEAST_SHARE]
        return np.diff(bounds), places


def _weigh(rows: DataFrame, scanner: Scanner) -> None:
    """Set the rarity of every licence word: the logarithm of all documents over those that hold it."""
    words = scanner.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                counts += np.append(scanner.known(texts)[2].sum(axis=0), len(texts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    # One row for each licence word, whatever the size of the corpus.
    counts = np.zeros(len(words) + 1)
    for row in rows.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    scanner.rarity = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: tuple[Notice, ...] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key`, `n_words`, and `found`, the places of notices and phrases.

    A place has the `label`, whether it is one of the `phrases`, the first `word` (from 0) and the `share` of words
    that stand there. Every place of a phrase is found. NULL and empty texts have no words and no places. Repeated
    rows and NULL keys stay as they are, other columns are not read, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scanner = Scanner(notices, phrases)
    _weigh(rows, scanner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([n.label for n, *_ in scanner.templates])
        phrase = pa.array([p for _, p, *_ in scanner.templates])
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                sizes, places = scanner.find(texts)
                file, word, number, share = np.array(sorted(places)).reshape(-1, 4).T
                number = pa.array(number.astype(np.int64))
                items = pa.StructArray.from_arrays([labels.take(number), phrase.take(number), pa.array(word.astype(np.int64)), pa.array(share)], ["label", "phrase", "word", "share"])
                found = pa.ListArray.from_arrays(np.searchsorted(file, np.arange(len(texts) + 1)).astype(np.int32), items)
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, len(texts)), pa.array(sizes, pa.int64()), found], ["key", "n_words", "found"])
                start += len(texts)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_words long, found {FOUND}").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where its licence phrases stand. `score` is the best share of any place."""
    found = scan(read_table(spark, data_dir, "documents"))
    phrases = F.filter("found", lambda place: place["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    words = F.transform(phrases, lambda place: place["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("found", lambda place: place["share"])), F.lit(0.0))).alias("score"),
    )
