"""Mix the sources of a corpus to target shares by systematic sampling.

Each document is due an expected number of copies: its source's target over the source's size. Within a
source, the expected copies are summed up in order of document size, one random offset is added, and a
document is taken once for each whole number that the sum crosses at it. Every source so comes out near
its target with short and long documents alike, and a rerun takes the same documents. Of a few random
offsets, each source uses the one that brings its words nearest to the target, which matters where a
source has few documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.llm.ordering import running_total
from aeris.session import stored
from aeris.sources.tables import read_table

#: Expected copies are whole numbers of this share of a copy, so that sums are exact in any order.
UNIT = 1_000_000
#: Random offsets that each source chooses from.
OFFSETS = 16


def word_count(text: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space. 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The share of all words that each source is to have: `source`, `source_size` and `target`.

    Sources weigh `weights` in turn, in ascending order with NULL last. A target stops at `most_copies`
    times its source's size, and what is left over goes to the other sources by weight. The targets sum up
    to the size of the corpus.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    most = (F.col("source_size") * most_copies).cast("double")
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    # Sources that reach their limit first come first. The first one that stays below its limit, when it and
    # all later ones share the rest by weight, sets the level for all of them.
    order = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))
    placed = weighed.select("*", F.row_number().over(order).alias("place"), (rest / F.sum("weight").over(later)).alias("level"), most.alias("limit"))
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))
    free = placed.withColumn("common", F.min(below).over(every)["level"])
    target = F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.col("limit"))
    return free.select("source", "source_size", target.alias("target"))


def draw(docs: DataFrame, seed: int = 1, most_copies: int = 3, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row for each document: `key`, `source`, `size`, `source_size`, `target` and `copies`.

    A NULL or empty text has size 0; such documents are drawn like others and add no words. A source
    without any words has no target and no copies. Rows with equal key, source and size are drawn alike.
    Other columns are not read, and an empty table gives an empty result.
    """
    columns = ["key", "source", "size"]
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size")), "mixing-sizes")
    shares = stored(targets(sizes, most_copies=most_copies).withColumnRenamed("source", "of"), "mixing-targets")
    planned = sizes.distinct().join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    due = F.least(F.lit(most_copies * UNIT), F.round(F.col("target") / F.col("source_size") * UNIT))
    planned = planned.withColumn("due", F.when(F.col("source_size") > 0, due).otherwise(0).cast("long"))
    summed = stored(running_total(planned, "due", ["size", "key"], within=["source"]), "mixing-sums")
    offset = lambda i: F.pmod(F.xxhash64((F.lit(seed) + i).cast("int"), F.coalesce("source", F.lit("\0"))), F.lit(UNIT))
    crossed = lambda at: F.floor(at / UNIT)
    taken = lambda shift: crossed(F.col("before") + F.col("due") + shift) - crossed(F.col("before") + shift)
    missed = [F.struct(F.abs(F.sum(taken(offset(i)) * F.col("size")) - F.first("target")).alias("by"), F.lit(i).alias("i")) for i in range(OFFSETS)]
    best = stored(summed.groupBy(F.col("source").alias("of")).agg(F.least(*missed)["i"].alias("best")), "mixing-offsets")
    summed = summed.join(best, F.col("source").eqNullSafe(F.col("of")))
    copies = taken(offset(F.col("best"))).cast("int")
    drawn = summed.select(*columns, "source_size", "target", copies.alias("copies"))
    same = [sizes[c].eqNullSafe(drawn[c]) for c in columns]
    return sizes.join(drawn, same).select(sizes["key"].alias(key), sizes["source"], sizes["size"], "source_size", "target", "copies")


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix, all columns as they are, each row as often as it is taken."""
    drawn = draw(docs, seed).where("copies > 0").select(F.col("doc_id").alias("__key"), F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("copies").alias("__copies")).distinct()
    sized = docs.withColumn("__words", word_count("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__key")) & F.col("source").eqNullSafe(F.col("__source")) & (F.col("__words") == F.col("__size"))
    taken = sized.join(drawn, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    taken = draw(read_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
