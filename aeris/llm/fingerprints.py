"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint holds the `SIZE` smallest distinct hashes of a text's shingles in ascending order. Those of
parts merge to that of the whole, and two of them estimate how alike their texts are. Everything here is an
expression of Spark's own functions, so fingerprints are computed, merged and compared inside any query.

A text without words has an empty fingerprint; NULL counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Estimates have a standard error of about 1 / sqrt(SIZE).
SIZE = 128


def fingerprint(text: str | Column, words: int = 5, size: int = SIZE) -> Column:
    """The fingerprint of a text, over runs of `words` consecutive words; all its words if it has fewer."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(found, lambda w: F.xxhash64(w))

    def shingles(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(own) - words), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(words))))
        return F.when(F.size(own) >= words, runs).when(F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<bigint>"))

    return smallest(_bind(hashes, shingles), size)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return smallest(F.concat(one, other), size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common, 0 to 1. Two empty texts are alike."""
    common = F.array_intersect(one, other)
    share = lambda both: F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, common)) / F.size(both))
    return _bind(merge(one, other, size), share)


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below `size`."""
    share = (F.element_at(own, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) / share)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1. An empty text is contained in any."""
    common = resemblance(one, other, size) * distinct_shingles(merge(one, other, size), size)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(one, size)))


def as_text(own: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def compare_editions(texts: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited version, and how alike they are.

    ``texts`` has `doc_id`, `text`, `edited` and `next_fingerprint`, that of the next document, which tells how alike
    unrelated texts seem. Neither text may be NULL.
    """
    both = texts.select("*", fingerprint("text").alias("own"), fingerprint("edited").alias("changed"))
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_fingerprint")).alias("near_next"),
    )
