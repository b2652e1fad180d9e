"""Each stage of the corpus pipeline keeps the columns of its documents, and its decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_on_documents_with_an_extra_column(spark, scratch):
    draw = random.Random(1)
    words = ["".join(draw.choice("aeinrst") for _ in range(6)) for _ in range(900)]
    sentence = lambda n: " ".join(draw.choice(words) for _ in range(n))
    # Made-up documents: a menu on all sites, an insult (an invented word) in some, copies, empty ones.
    rows = [(i, f"Home | News\n{sentence(30)}{' gromblex ' if i % 5 == 0 else ' '}{sentence(10)}", "en", f"s{i % 5}") for i in range(300)]
    rows += [(1000 + i, f"{rows[1][1]} more{i}", "en", "s1") for i in range(20)] + [(2000, None, None, None), (2001, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({"n_chars": F.length("text").cast("long"), "copies": F.lit("x")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
        docs = docs.cache()
        counts.append((docs.count(), docs.where("text LIKE '%gromblex%'").count(), docs.where("text LIKE 'Home%'").count()))
    (_, toxic, _), (after_lines, _, menus), (unique, _, _), _ = counts
    assert (toxic, menus, after_lines - unique) == (0, 1, 20), counts
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert encoded.count() == docs.count() and encoded.where("n_tokens * 4 != octet_length(ids)").count() == 0
