"""Store the token ids of a corpus compactly, in document order, and read them back in parallel.

A store is a Parquet folder whose rows are segments: consecutive documents of about SEGMENT_IDS ids,
entropy coded with one shared frequency table (see `range_coding`), beside the keys and lengths of the
documents. Segments are numbered by `part` and `segment` in ascending order of the documents. Each is
read alone, so readers split a store at any row, and a wrong checksum is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm import range_coding
from aeris.llm.byte_bpe import load, packed
from aeris.llm.ordering import running_total
from aeris.llm.words import running, slices, tokenizer_file
from aeris.session import run_folder, stored
from aeris.sources.tables import read_table

#: A segment closes with the document that takes it to this many ids.
SEGMENT_IDS = 2_000_000

ARRAYS = {"symbols": "<u4", "frequencies": "<u4", "states": "<u8", "word_counts": "<u4", "words": "<u4", "checksums": "<u4"}
SEGMENTS = "part int, segment int, size long, keys array<long>, lengths array<long>, " + ", ".join(f"{a} binary" for a in ARRAYS)


def _segment(part: int, number: int, keys: list[pa.Array], ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    coded = range_coding.encode(np.concatenate(ids))
    row = {"part": part, "segment": number, "size": coded.size}
    row |= {"keys": pa.concat_arrays(keys).to_pylist(), "lengths": np.concatenate(lengths)}
    row |= {name: getattr(coded, name).astype(kind).tobytes() for name, kind in ARRAYS.items()}
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * len(ARRAYS)]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every document, append `end_id`, and write a new store at `path` in ascending order of `key`.

    A NULL or empty text is only the end id. NULL keys come first; rows of one key stay next to each other,
    ordered by the hash of their text. An empty table makes an empty store.
    """
    model = docs.sparkSession.sparkContext.broadcast(load(vocabulary))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, waiting = TaskContext.get().partitionId(), 0, 0
        keys, ids, lengths = [], [], []
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                own, bounds = model.value.encode(texts)
                keys.append(batch.column("key").slice(start, len(texts)))
                ids.append(np.insert(own, bounds[1:], end_id).astype("<u4"))
                lengths.append(np.diff(bounds) + 1)
                waiting, start = waiting + len(ids[-1]), start + len(texts)
                if waiting >= SEGMENT_IDS:
                    yield _segment(part, number, keys, ids, lengths)
                    number, waiting, keys, ids, lengths = number + 1, 0, [], [], []
        if waiting:
            yield _segment(part, number, keys, ids, lengths)

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a store: `key`, `start` (ids of all documents before it), and its packed `ids`."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One small row for each segment, stored so that the join below knows its size.
    starts = stored(running_total(segments.select("part", "segment", "size"), "size", ["part", "segment"], name="start"), "segment-starts")
    rows = segments.join(starts.drop("size"), ["part", "segment"]).select("start", "size", "keys", "lengths", *ARRAYS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                arrays = {a: np.frombuffer(batch.column(a)[i].as_buffer(), dtype=kind) for a, kind in ARRAYS.items()}
                ids = range_coding.decode(range_coding.Segment(batch.column("size")[i].as_py(), **arrays))
                bounds = running(batch.column("lengths")[i].values.to_numpy())
                start = pa.array(batch.column("start")[i].as_py() + bounds[:-1], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("keys")[i].values, start, packed(ids, bounds)], ["key", "start", "ids"])

    return rows.mapInArrow(run, "key long, start long, ids binary")


def stored_token_index(spark: SparkSession, data_dir: str, vocabulary: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents to a new store, read it back, and report where each document lies in it.

    `vocabulary` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary or tokenizer_file("word_bpe_49k.json"), end_id)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
