"""Exact top-k search by inner product, with sorted lists and no random access.

The components of all candidates in one dimension form a sorted list. A query reads each list from the
end that its own component favours. What it has read bounds every candidate's score: components not read
yet lie between the last one read and the list's other end. Reading stops for a query once no candidate
outside a short remainder can reach its k-th best lower bound, and the remainder gets its final scores.

Candidates and queries are dealt into blocks, and a task searches one block of candidates for one block of
queries, all queries at once. The best k of every block meet in a last ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.session import stored
from aeris.sources.tables import read_table

CANDIDATES, QUERIES = 8192, 1024
#: Shares of the lists that are read before the queries are looked at again.
DEPTHS = (0.25, 0.5, 0.75, 0.9, 1.0)


def remainder(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query, which candidates can be among its k best once reading has stopped.

    More than 4 * k are left only where ties ask for it.
    """
    for_high, for_low = np.maximum(queries, 0), np.minimum(queries, 0)
    lists = np.sort(vectors, axis=0)
    lowest, highest, n = lists[0], lists[-1], len(vectors)
    own = query_ids[:, None] == ids[None, :]
    near = ~own
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        if n <= k or not len(waiting):
            break
        read = max(1, int(n * depth))
        top, bottom = lists[n - read], lists[read - 1]
        least = for_high[waiting] @ np.where(vectors >= top, vectors, lowest).T
        least += for_low[waiting] @ np.where(vectors <= bottom, vectors, highest).T
        least[own[waiting]] = -np.inf
        most = for_high[waiting] @ np.maximum(vectors, top).T + for_low[waiting] @ np.minimum(vectors, bottom).T
        bar = np.partition(least, n - k, axis=1)[:, n - k]
        near[waiting] &= most >= bar[:, None]
        waiting = waiting[near[waiting].sum(axis=1) > 4 * k]
    return near


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best candidates of a block for each query, as (query, candidate, score); ties go to the smaller id.

    Components are whole numbers small enough for every sum to be exact as a double.
    """
    near, found = remainder(ids, vectors, query_ids, queries, k), []
    for i, query in enumerate(queries):
        left = np.flatnonzero(near[i])
        scores = vectors[left] @ query
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(int(query_ids[i]), int(ids[left[b]]), int(scores[b])) for b in best]
    return found


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of each query: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both tables have `id` and `vector`, an array of whole numbers of at most 2 ** 23. A query's own id is no
    candidate for it, and ties go to the smaller id. Vectors that are NULL, hold NULL or have no component
    take no part, and vectors of different lengths are not compared. A query without candidates has no rows.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()) & F.col("id").isNotNull()
    own, all_ = (stored(t.where(usable).select("id", "vector", F.size("vector").alias("length")), "top-k-vectors") for t in (queries, candidates))
    # Vectors are dealt into as many blocks as their number asks for.
    own_blocks, blocks = (max(1, -(-t.count() // most)) for t, most in ((own, QUERIES), (all_, CANDIDATES)))
    dealt = lambda t, q, c: t.select("length", q.alias("q"), c.alias("c"), "id", "vector")
    part, every = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["length", "q", "c"]

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)

    def run(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and asked.num_rows:
            found = search_block(asked.column("id").to_numpy(), matrix(asked), asking.column("id").to_numpy(), matrix(asking), k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    pairs = dealt(own, part(own_blocks), every(blocks)).groupBy(*keys).cogroup(dealt(all_, every(own_blocks), part(blocks)).groupBy(*keys))
    found = pairs.applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all others, on components in 256ths."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("embedding").isNotNull() & F.forall("embedding", finite)
    vectors = read_table(spark, data_dir, "embeddings").where(sound).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    return top_k(vectors.where(F.col("id") % every == 0), vectors)
