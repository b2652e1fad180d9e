"""Group near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact verification.

Two documents are linked when their sets of word shingles overlap by at least a percentage of their
union; linked documents, and documents linked through others, form a group. The work runs in steps that
never compare all members of a group with each other:

1. Every text is reduced to the size, fingerprint and MinHash signature of its set. Documents with equal
   sets are one class from here on, represented by the smallest key.
2. Signatures are cut into bands. Classes that agree on a band share a bucket; in each bucket one class,
   drawn at random, is the hub, and the others are candidates for a link to it.
3. Signatures of a candidate pair are compared batch by batch. A pair is dropped once the probability
   that it is similar enough, given the matches so far, falls below `MISS`.
4. Pairs that remain are decided on their whole sets, and links are joined to components.
5. Where buckets still hold several components, every class outside the largest is compared with all
   classes of the others, in blocks: a task holds two blocks at most and returns one link for each class
   and component, so that work on a large group is split and its pairs are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.shingles import mix, shingle_sets, signatures
from aeris.llm.words import running, slices
from aeris.operators.geo import connected_components
from aeris.session import stored
from aeris.sources.tables import read_table

#: 32 bands of 6 hashes find a pair with 80% in common with probability 0.9999, one with 30% in 1 of 40 cases.
BANDS, ROWS = 32, 6
BATCH = 32
#: Most classes that each side of a task holds while open buckets are settled.
BLOCK = 1024
#: Probability with which a pair that is similar enough may be dropped after any batch.
MISS = 1e-6


@cache
def least_matches(percent: int, compared: int, miss: float = MISS) -> int:
    """Fewest matches among `compared` hashes that leave a pair in.

    With every similarity equally likely beforehand, the similarity after m matches in n has a beta
    distribution, whose tail above the threshold is the chance of at most m successes in n + 1 draws.
    """
    share, tail = percent / 100, 0.0
    for matches in range(compared + 1):
        tail += comb(compared + 1, matches) * share**matches * (1 - share) ** (compared + 1 - matches)
        if tail >= miss:
            return matches
    return compared


def _fixed_binary(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    bounds = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] * values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), width)


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """Key, set size, set fingerprint and signature of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                members, bounds = shingle_sets(texts, size)
                sums = np.zeros((len(texts), 2), dtype=np.uint64)
                full = np.diff(bounds) > 0
                for k in range(2):
                    if full.any():
                        sums[full, k] = np.add.reduceat(mix(members + np.uint64(k)), bounds[:-1][full])
                columns = [
                    batch.column("key").slice(start, len(texts)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(sums[:, 0].view(np.int64)),
                    pa.array(sums[:, 1].view(np.int64)),
                    _fixed_binary(signatures(members, bounds, BANDS * ROWS)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "set_a", "set_b", "signature"])
                start += len(texts)

    return docs.mapInArrow(run, "key long, n_shingles long, set_a long, set_b long, signature binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """One row for each class and band: the bucket it falls into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("signature"), "<u4", BANDS * ROWS).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
            for row in range(ROWS):
                bucket = mix(bucket ^ parts[:, :, row])
            node = np.repeat(batch.column("node").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel().view(np.int64)), pa.array(node)], ["bucket", "node"])

    return classes.select("node", "signature").mapInArrow(run, "bucket long, node long")


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) that their signatures do not rule out."""
    least = [(n, least_matches(percent, n)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_matrix(batch.column(c), "<u4", BANDS * ROWS) for c in ("signature_a", "signature_b"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for compared, enough in least:
                part = slice(compared - BATCH, compared)
                matches[left] += (one[left, part] == other[left, part]).sum(axis=1)
                left = left[matches[left] >= enough]
            yield batch.select(["a", "b"]).take(pa.array(left))

    sides = [classes.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The whole sets of the given classes, packed as 64-bit members, computed again from the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                members, bounds = shingle_sets(texts, size)
                offsets = pa.py_buffer((bounds * 8).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(members)])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, len(texts)), packed], ["node", "members"])
                start += len(texts)

    return docs.join(nodes.select(F.col("node").alias("key")), "key", "left_semi").mapInArrow(run, "node long, members binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets have at least `percent` of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("members_a", "members_b"):
                column = batch.column(name)
                data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64)
                sizes = np.array([len(x) // 8 for x in column.to_pylist()], dtype=np.int64)
                sides.append((data, running(sizes)))
            keep, start = np.zeros(batch.num_rows, dtype=bool), 0
            while start < batch.num_rows:  # parts of bounded size whose pair numbers fit beside 48-bit members
                stop = min(batch.num_rows, start + 1024)
                tagged = []
                for data, bounds in sides:
                    pair = np.repeat(np.arange(stop - start, dtype=np.uint64), np.diff(bounds[start : stop + 1]))
                    tagged.append(data[bounds[start] : bounds[stop]] | (pair << np.uint64(48)))
                both = np.sort(np.concatenate(tagged))
                twice = both[1:][both[1:] == both[:-1]] >> np.uint64(48)
                common = np.bincount(twice.astype(np.int64), minlength=stop - start)
                union = sum(np.diff(bounds[start : stop + 1]) for _, bounds in sides) - common
                keep[start:stop] = 100 * common >= percent * union
                start = stop
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sides = [sets.select(F.col("node").alias(c), F.col("members").alias(f"members_{c}")) for c in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "members_a", "members_b").mapInArrow(run, "a long, b long")


def _settled(placed: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes that share a bucket but not yet a component: one for each class and component."""
    counts = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("most"), F.count(F.lit(1)).alias("labels"))
    open_buckets = largest.where("labels > 1").select("bucket", F.col("most.label").alias("most"))
    # Buckets around one component are settled together: other bands repeat the same classes.
    around = stored(placed.join(open_buckets, "bucket").select("most", "node", "label").distinct(), "near-duplicate-open")
    outside = F.col("label") != F.col("most")
    blocks = around.groupBy("most").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.ceil(F.count_if(outside) / BLOCK).alias("outside_blocks")
    )
    sized = around.join(blocks, "most").join(classes, "node").join(sets, "node")
    block = lambda n: F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1)))
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    content = ["node", "label", "signature", "members"]
    searching = sized.where(outside).select("most", block(F.col("outside_blocks")).alias("x"), each(F.col("blocks")).alias("y"), F.lit(True).alias("searching"), *content)
    searched = sized.select("most", each(F.col("outside_blocks")).alias("x"), block(F.col("blocks")).alias("y"), F.lit(False).alias("searching"), *content)

    def run(table: pa.Table) -> pa.Table:
        searching = table.column("searching").to_numpy()
        nodes, labels = table.column("node").to_numpy(), table.column("label").to_numpy()
        hashes = _matrix(table.column("signature"), "<u4", BANDS * ROWS)
        packed = table.column("members").to_pylist()
        bounds = running(np.array([len(x) // 8 for x in packed], dtype=np.int64))
        known, members = np.unique(np.frombuffer(b"".join(packed), dtype=np.uint64), return_inverse=True)
        there = np.flatnonzero(~searching)
        held = np.concatenate([members[bounds[i] : bounds[i + 1]] for i in there]) if len(there) else members[:0]
        sizes = np.diff(bounds)
        starts = running(sizes[there])[:-1]
        found = []
        for i in np.flatnonzero(searching):
            plausible = labels[there] != labels[i]
            for part in range(0, BANDS * ROWS, BATCH):
                on = np.flatnonzero(plausible)
                same = (hashes[there[on], : part + BATCH] == hashes[i, : part + BATCH]).sum(axis=1)
                plausible[on] = same >= least_matches(percent, part + BATCH)
            if not plausible.any():
                continue
            own = np.zeros(len(known), dtype=np.int32)
            own[members[bounds[i] : bounds[i + 1]]] = 1
            common = np.add.reduceat(own[held], starts)
            linked = np.flatnonzero(plausible & (100 * common >= percent * (sizes[there] + sizes[i] - common)))
            _, first = np.unique(labels[there[linked]], return_index=True)
            found += [(nodes[i], nodes[there[k]]) for k in linked[first]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return searching.union(searched).groupBy("most", "x", "y").applyInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest key of the document's group, and `kept` marks the documents that have
    it. Texts are whole; NULL texts and texts without words have no shingles, and are groups of their own.
    Rows that repeat a key are one document and fall into one group. Rows with a NULL key are linked with
    nothing: their `component_id` is NULL and they are kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = stored(_sketch(rows, size), "near-duplicate-sketches")
    full = sketches.where("n_shingles > 0 AND key IS NOT NULL")
    same_set = ["n_shingles", "set_a", "set_b"]
    representatives = full.groupBy(*same_set).agg(F.min("key").alias("node"))
    members = stored(full.select("key", *same_set).join(representatives, same_set).select("key", "node"), "near-duplicate-classes")
    # A class is represented by the row of its smallest key.
    classes = full.join(members.where("key = node").distinct(), "key").select("node", "signature")

    buckets = _buckets(classes)
    hubs = buckets.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node", "bucket").alias("draw"), "node")).alias("hub"), F.count(F.lit(1)).alias("n")
    )
    shared = stored(
        buckets.join(hubs.where("n > 1").select("bucket", F.col("hub.node").alias("hub")), "bucket"), "near-duplicate-buckets"
    )
    sets = stored(_sets(rows, shared.select("node").distinct(), size), "near-duplicate-sets")
    candidates = shared.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).where("a < b").distinct()
    links = stored(_verified(_plausible(candidates, classes, percent), sets, percent), "near-duplicate-links")
    labels = _components(spark, members, links)
    placed = shared.join(labels, "node").select("bucket", "node", "label")
    more = stored(_settled(placed, classes, sets, percent), "near-duplicate-links")
    if not more.isEmpty():
        labels = _components(spark, members, links.union(more))

    of_key = members.join(labels, "node").groupBy("key").agg(F.min("label").alias("component_id"))
    return (
        sketches.select("key", "n_shingles")
        .join(of_key, "key", "left")
        .select(
            F.col("key").alias(key),
            "n_shingles",
            F.coalesce("component_id", "key").alias("component_id"),
            F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(True)).alias("kept"),
        )
    )


def _fewer(edges: DataFrame) -> DataFrame:
    """Edges that join the same nodes: each node keeps its smallest neighbour, which its other neighbours turn to.

    A large group has many links for each node; what is left is little more than one.
    """
    ordered = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
    least = ordered.groupBy("node").agg(F.min("other").alias("src"))
    turned = ordered.join(least, "node").select("src", F.col("other").alias("dst"))
    return least.select("src", F.col("node").alias("dst")).union(turned).where("src != dst").distinct()


def _components(spark: SparkSession, members: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest class of each class's component. Classes that share a key are linked by it."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        members.where("key != node").join(members.where("key = node").select("key").distinct(), "key").select(F.col("key"), F.col("node"))
    )
    for _ in range(2):
        edges = _fewer(edges)
    edges = stored(edges, "near-duplicate-edges")
    linked = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    found = connected_components(spark, linked, edges)
    nodes = members.select("node").distinct()
    return nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of neighbouring words."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), size=2)
