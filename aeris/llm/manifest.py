"""A Merkle manifest of a table: one digest vouches for all rows, and a short proof for each one.

Rows are leaves, in order within their group. Every `RUN` consecutive nodes become their parent until one is left,
the group's top; the tops of all groups make a tree of their own, whose last node is the root. A node is labelled
with the interval of leaf ranks that it covers. Intervals of one level fall into buckets of equal width, so a node
finds its parent by an equality join on the bucket and by the interval that contains its own. Within a parent,
the nodes whose intervals differ from its own are its siblings. Paths are attached from the top down: each join
adds one level to nodes that are three times as many, so nearly all work is the last join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeris.llm.ordering import running_total
from aeris.session import stored

#: Consecutive nodes that share a parent.
RUN = 3
PATH = "array<struct<left: string, right: string>>"


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*columns: Column | str) -> Column:
    """A row's leaf: the digest of its values, each after its length in bytes; NULL is a dash, so no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def _climb(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The families of every level, lowest first: a parent's interval and digest, and its children in order."""
    nodes, levels, width = leaves.select("tree", "n", "low", (F.col("low") + 1).alias("high"), "digest"), [], 1
    while width < most:
        several = nodes.where(F.col("n") > width)  # trees that have more than one node left
        width *= RUN
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")
        families = several.groupBy("tree", "n", F.floor(F.col("low") / width).alias("bucket")).agg(F.min("low").alias("low"), F.max("high").alias("high"), children)
        nodes = stored(families.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "manifest-level")
        levels.append(nodes)
    return levels


def _attach(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Nodes with `path`, the siblings on the way to the top, and `top`. A node without a parent is the top."""
    own = nodes.withColumn("in", F.floor(F.col("low") / width))
    above = parents.select(*(F.col(c).alias(f"above_{c}") for c in ("tree", "bucket", "low", "high", "children", "path", "top")))
    contained = (F.col("low") >= F.col("above_low")) & (F.col("high") <= F.col("above_high"))
    joined = own.join(above, (F.col("tree") == F.col("above_tree")) & (F.col("in") == F.col("above_bucket")) & contained, "left")
    side = lambda apart: F.array_join(F.transform(F.filter("above_children", apart), lambda c: c["digest"]), "")
    siblings = F.struct(side(lambda c: c["high"] <= F.col("low")).alias("left"), side(lambda c: c["low"] >= F.col("high")).alias("right"))
    path = F.when(F.col("above_tree").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(siblings), F.col("above_path")))
    return joined.select(*nodes.columns, path.alias("path"), F.coalesce("above_top", "digest").alias("top"))


def _tree(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """`rows` (with `tree` and `digest`) with their `path` and `top`, and the top of every tree."""
    sizes = stored(rows.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "manifest-sizes")
    ranked = running_total(rows.withColumn("one", F.lit(1)), "one", order, ["tree"], "low").drop("one")
    leaves = stored(ranked.join(sizes, "tree").withColumn("high", F.col("low") + 1), "manifest-leaves")
    levels = _climb(leaves, sizes.agg(F.max("n")).first()[0] or 1)
    tops = reduce(DataFrame.unionByName, (nodes.where("high - low = n").select("tree", "digest") for nodes in [leaves, *levels]))
    if not levels:  # groups of one row each
        return leaves.withColumns({"path": F.array().cast(PATH), "top": F.col("digest")}), tops
    parents = levels[-1].withColumns({"path": F.array().cast(PATH), "top": F.col("digest")})
    for k in reversed(range(len(levels) - 1)):
        parents = _attach(levels[k], parents, RUN ** (k + 2))
    return _attach(leaves, parents, RUN), tops


def build(rows: DataFrame, leaf: str = "leaf", order: str = "doc_id", within: str = "source") -> DataFrame:
    """All rows and columns with `subroot` (the top of the row's group), `root` and `path`, the row's proof.

    `path` has one entry for each level from the leaf to the root: the digests `left` and `right` of the node,
    empty where it has no sibling. Leaves follow `order`, NULL first; rows that share a key follow their digests.
    Groups follow `within` by their UTF-8 bytes, the NULL group first. An empty table has no root and no rows.
    """
    tree = F.coalesce(F.concat(F.lit("."), F.col(within).cast("string")), F.lit(""))
    given = rows.select(F.struct(*rows.columns).alias("row"), F.col(order).alias("key"), F.col(leaf).alias("digest"), tree.alias("tree"))
    leaves, tops = _tree(stored(given, "manifest-rows"), ["key", "digest"])
    groups, _ = _tree(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    groups = stored(groups.select("group", F.col("path").alias("on"), F.col("top").alias("root")), "manifest-groups")
    proved = leaves.join(groups, F.col("tree") == F.col("group"))
    return proved.select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "on").alias("path"))


def proof_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to with the siblings of a proof. Only the leaf that the proof was made for leads to the root."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def prove(rows: DataFrame) -> DataFrame:
    """Check rows as they are shown now against the manifest of what they were.

    ``rows`` has `doc_id`, `source`, `leaf` (the digest on record) and `shown` (that of the row to check). Each shown
    digest is folded with the siblings on record up to a root, which equals the manifest's only if nothing changed.
    """
    folded = build(rows).select("*", fold("shown").alias("folded_root"))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
