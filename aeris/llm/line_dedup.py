"""Remove lines that many sites repeat in different documents: menus, footers, licence notes, passages.

A line is boilerplate if it stands on at least `MIN_SITES` sites and in as many documents that are no copies of
each other. Sites and texts are counted with mergeable HyperLogLog sketches; lines whose estimates are near the
threshold are counted exactly. Equal texts count as one document, however often they were copied. Edited copies
are taken off one group at a time: one text of the line serves as the model, its copies go, and if a text is left
after `MIN_SITES - 1` models, enough documents are no copies of each other. Their number plays no part.

A copy is known by its own text, the lines that are not widespread: many pairs of neighbouring words there stand in
the model too, while pages that share a menu have nothing else in common, however long the menu. So lines of
documents that were copied whole stay, and are left to document deduplication.

Only Spark's own functions run here, and lines travel as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.session import stored
from aeris.sources.tables import read_table

MIN_SITES = 4
#: Sketches of 2 ** 11 registers have a standard error of about 2.3%; three of them count as near.
SKETCH_BITS = 11
NEAR = 0.07
#: Word pairs kept for each text, those with the smallest hashes, and the share of them that edited copies have in common.
PAIRS = 128
ALIKE = 0.3
#: A text whose own lines hold less than this share of its word pairs is compared as a whole.
OWN = 1 / 32
#: Up to so many boilerplate lines (16 bytes each) are looked up where the texts are; beyond it texts are joined to their lines.
MOST_LOOKED_UP = 1_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """Key, site, hash and text's hash of every line that has more than white space."""
    hashes = F.transform(F.split("text", "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    rows = docs.select("key", "site", F.xxhash64("text").alias("content"), F.explode(F.array_distinct(hashes)).alias("line"))
    return rows.where("line IS NOT NULL")


def _mark(line: Column) -> Column:
    """The lower half of a line's hash, which tells the lines of one text apart."""
    return line.bitwiseAND(F.lit(0xFFFFFFFF))


def _word_pairs(text: str) -> Column:
    """A text's pairs of neighbouring words with the smallest hashes, in order: the hash in the upper half, the line's mark in the lower."""

    def of_line(line: Column) -> Column:
        words, mark = line["words"], line["mark"]
        pair = lambda one, other: F.shiftleft(F.hash(one, other).cast("long"), 32).bitwiseOR(mark)
        return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))), F.slice(words, 2, F.size(words)), pair)

    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    split = F.transform(lines, lambda line: F.struct(F.split(F.trim(line), r"\s+").alias("words"), _mark(F.xxhash64(line)).alias("mark")))
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(split, of_line)))), 1, PAIRS)


def _hashes(pairs: Column) -> Column:
    return F.array_distinct(F.transform(pairs, lambda pair: F.shiftright(pair, 32).cast("int")))


def _alike(own: str, model: str) -> Column:
    """Whether most word pairs of a text's own lines stand in the model, as far as the model's smallest hashes reach; a short model is whole."""
    reached = F.filter(own, lambda pair: (F.size(model) < PAIRS // 2) | (pair <= F.array_max(model)))
    return (F.size(reached) > 0) & (F.size(F.array_intersect(own, model)) >= ALIKE * F.size(reached))


def _widespread(lines: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Lines on `least` sites and in as many different texts, with the smallest key that has each; and the rows of repeated lines."""
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    repeated = stored(lines.join(often.select("line"), "line", "left_semi"), "repeated-lines")
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS)))
    spread = repeated.groupBy("line").agg(estimate("site").alias("sites"), estimate("content").alias("contents"), F.min("key").alias("first"))
    near = lambda value: F.abs(value - least) <= max(1.0, least * NEAR)
    spread = stored(spread.withColumn("unsure", near(F.col("sites")) | near(F.col("contents"))), "line-spread")
    # Distinct pairs first, so that a frequent line is counted in many tasks.
    unsure = repeated.join(spread.where("unsure").select("line"), "line", "left_semi")
    exact = [unsure.select("line", c).distinct().groupBy("line").agg(F.count(c).alias(f"exact_{c}")) for c in ("site", "content")]
    counted = spread.join(exact[0], "line", "left").join(exact[1], "line", "left")
    sites, contents = F.coalesce("exact_site", "sites"), F.coalesce("exact_content", "contents")
    return stored(counted.where((sites >= least) & (contents >= least)).select("line", "first"), "widespread-lines"), repeated


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Boilerplate lines of a table with `key`, `site` and `text`: `line` (its hash) and `first`, the smallest key that has it."""
    widespread, repeated = _widespread(_lines(docs), min_sites)
    by_text = repeated.join(widespread.select("line"), "line", "left_semi").groupBy("content").agg(F.collect_set("line").alias("lines"))
    pairs = docs.select(F.xxhash64("text").alias("content"), _word_pairs("text").alias("pairs")).groupBy("content").agg(F.first("pairs").alias("pairs"))
    texts = by_text.join(pairs, "content").withColumn("marks", F.transform("lines", _mark))
    own = F.filter("pairs", lambda pair: ~F.array_contains("marks", _mark(pair)))
    texts = texts.withColumn("own", F.when(F.size(own) > OWN * F.size("pairs"), own).otherwise(F.col("pairs")))
    texts = stored(texts.select("content", "lines", _hashes(F.col("pairs")).alias("pairs"), _hashes(F.col("own")).alias("own")), "word-pairs")
    left = texts.select("content", F.explode("lines").alias("line"), "own")
    for _ in range(min_sites - 1):
        # Few lines are widespread, so their models are small: they go to the texts while their stored size allows.
        chosen = stored(left.groupBy("line").agg(F.min("content").alias("content")), "chosen-models")
        model = stored(chosen.join(texts, "content").select("line", F.col("content").alias("of"), F.col("pairs").alias("model")), "line-models")
        left = left.join(model, "line").where((F.col("content") != F.col("of")) & ~_alike("own", "model")).select("content", "line", "own")
        left = stored(left, "texts-left")
    return widespread.join(left.select("line").distinct(), "line", "left_semi")


def _lookup(found: DataFrame) -> Column:
    """All boilerplate lines in one value: an array of small arrays, at the place that the end of a line's hash names."""
    places = F.sequence(F.lit(0), F.lit(0xFFFF))
    shelves = found.groupBy(F.col("line").bitwiseAND(0xFFFF).cast("int").alias("place")).agg(F.collect_list(F.struct("line", "first")).alias("lines"))
    every = found.sparkSession.range(1).select(F.explode(places).alias("place")).join(shelves, "place", "left")
    ordered = every.agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("lines", F.array()).alias("lines")))).alias("shelves"))
    return ordered.select("shelves.lines").scalar()


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """All rows and columns of `docs`, with boilerplate lines taken out of `text`.

    The document with the smallest key keeps a line, so no text is lost from the corpus. A document stays
    even if no line is left; its text is then empty. NULL and empty texts, lines of white space and rows
    with a NULL key stay as they are; a NULL site counts as no site. Rows that repeat a key are treated
    alike.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(site).alias("site"), F.col(text).alias("text")).where("key IS NOT NULL AND text IS NOT NULL")
    found = stored(boilerplate(rows, min_sites), "boilerplate")
    without = lambda drop: F.array_join(F.filter(F.split(text, "\n"), lambda line: (F.trim(line) == "") | ~drop(F.xxhash64(line))), "\n")
    if found.count() <= MOST_LOOKED_UP:
        here = lambda line: F.get("__shelves", line.bitwiseAND(0xFFFF).cast("int"))
        cleaned = without(lambda line: F.exists(here(line), lambda other: (other["line"] == line) & (other["first"] != F.col(key))))
        cleaned = F.when(F.col(key).isNull(), F.col(text)).otherwise(cleaned)
        return docs.withColumn("__shelves", _lookup(found)).select(*(cleaned.alias(c) if c == text else F.col(c) for c in docs.columns))
    drop = _lines(rows).select("key", "line").join(found, "line").where("key != first")
    # A document's few boilerplate lines, each once.
    drops = stored(drop.groupBy("key").agg(F.collect_set("line").alias("__drop")), "boilerplate-by-document").withColumnRenamed("key", "__key")
    cleaned = F.when(F.col("__drop").isNull(), F.col(text)).otherwise(without(lambda line: F.array_contains("__drop", line)))
    return docs.join(drops, F.col(key) == F.col("__key"), "left").select(*(cleaned.alias(c) if c == text else F.col(c) for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that remain, and how many characters went."""
    docs = read_table(spark, data_dir, "documents")
    cleaned = remove_boilerplate(docs.withColumn("before", F.length("text")))
    return cleaned.select("doc_id", "source", "text", (F.col("before") - F.length("text")).alias("removed_chars"))
