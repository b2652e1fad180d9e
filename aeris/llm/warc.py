"""Write web pages to WARC archives and index archives in parallel.

Archives are uncompressed WARC 1.0 files. Repeated large payloads are written once; the other pages get
revisit records that refer to it.

A reader that starts in the middle of a file cannot trust the text that opens a record, as a payload may
hold it too. So every place that looks like a record is a candidate, and tells from its length where the
next record would begin. Pointer jumping from the start of the file then follows these offsets, and only
candidates that it reaches are records. Text between two records is put back together with the payload
that it belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeris.session import run_folder, stored
from aeris.sources.tables import read_table

OPENING = b"WARC/1.0\r\n"
BREAK = b"\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

#: Payloads of fewer bytes are written again each time.
LEAST_SHARED = 1000
#: Offsets are followed inside parts of a file of this many bytes first, and then from part to part.
PART_BYTES = 64 << 20

#: Columns of a record: name, and type in Spark and in Arrow.
RECORD = [
    ("page_id", "long", pa.int64()),
    ("record_type", "string", pa.string()),
    ("refers_to", "long", pa.int64()),
    ("payload_bytes", "long", pa.int64()),
    ("payload_digest", "string", pa.string()),
]


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record for each page to new archives at `path`.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with the largest key is a response
    and the others are revisits. NULL payloads are empty, NULL addresses too.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(url, F.lit("")).alias("url"), body.alias("body"))
    sizes = stored(rows.select("id", F.sha1(F.col("body").cast("binary")).alias("digest"), F.octet_length("body").alias("bytes")), "page-digests")
    shared = sizes.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    revisits = sizes.join(shared.where("n > 1"), "digest").where("id != first").select("id", "first").distinct()
    marked = rows.join(stored(revisits, "page-revisits"), "id", "left")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    new = F.col("first").isNull()
    block = F.when(new, F.concat(F.lit(HTTP_HEAD), "body")).otherwise(F.lit(HTTP_HEAD))
    record = F.concat(
        F.lit(OPENING.decode()),
        line("WARC-Type", F.when(new, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.coalesce(page(F.col("id")), F.lit("<urn:page:>"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.translate("url", "\r\n", "")),
        F.when(new, "").otherwise(line("WARC-Refers-To", page(F.col("first")))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # The writer ends each record with the two line breaks that the format asks for.
    marked.select(record.alias("value")).write.option("lineSep", BREAK.decode()).text(path)


def parse(record: bytes) -> tuple[int, tuple] | None:
    """Length that a record's header states, up to where the next one begins, and its columns. None if it is no record."""
    head, gap, block = record.partition(BREAK)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
    length = fields.get(b"Content-Length", b"")
    if not gap or not length.isdigit() or b"WARC-Type" not in fields:
        return None
    payload = block[: int(length)].partition(BREAK)[2]
    page, refers = (fields.get(n, b"").removeprefix(b"<urn:page:").removesuffix(b">") for n in (b"WARC-Record-ID", b"WARC-Refers-To"))
    columns = (int(page) if page else None, fields[b"WARC-Type"].decode(), int(refers) if refers else None, len(payload), hashlib.sha1(payload).hexdigest())
    return len(OPENING) + len(head) + len(BREAK) + int(length) + len(BREAK), columns


def _stretches(spark: SparkSession, path: str, columns: list[tuple[str, str, pa.DataType]], read: Callable[[bytes], tuple]) -> DataFrame:
    """Every stretch of the archives that an opening begins: file, split, place inside the split, size, and what `read` makes of it."""
    text = spark.read.option("lineSep", OPENING.decode()).text(path)
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value"))
    every = [("file", "string", pa.string()), *((n, "long", pa.int64()) for n in ("split", "inside", "size")), *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside = None, 0
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                file, split, value = (c[i].as_py() for c in batch.columns)
                if (file, split) != place:
                    place, inside = (file, split), 0
                # A stretch reaches to the next opening, which the reader has taken off.
                size = len(value) + len(OPENING)
                out.append((file, split, inside, size, *read(value)))
                inside += size
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], c[2]) for i, c in enumerate(every)], [c[0] for c in every])

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind, _ in every))


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch with its start in the file, the length that it states, and its columns as a record."""
    found = stored(_stretches(spark, path, [("stated", "long", pa.int64()), *RECORD], lambda x: _flat(parse(x))), "archive-candidates")
    # Splits cover a file without gaps, so their sizes add up to places in it. The first stretch of a file is
    # what stands before its first opening.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.groupBy("file", "split").agg(F.sum("size").alias("bytes")).withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    start = F.col("before") + F.col("inside") - len(OPENING)
    return found.join(stored(splits.drop("bytes"), "archive-splits"), ["file", "split"]).withColumn("start", start)


def _flat(parsed: tuple[int, tuple] | None) -> tuple:
    return (parsed[0], *parsed[1]) if parsed else (None,) * (1 + len(RECORD))


def _follow(starts: np.ndarray, ends: np.ndarray, entry: int | None) -> np.ndarray:
    """Where the chain from each candidate leaves this part, or, with an entry, the candidates on the chain from there."""
    order = np.argsort(starts)
    place = np.minimum(np.searchsorted(starts[order], ends), len(starts) - 1)
    inner = starts[order][place] == ends
    jump = np.where(inner, order[place], np.arange(len(starts)))
    reached = starts == entry
    while True:
        reached[jump[reached]] = True
        further = jump[jump]
        if np.array_equal(further, jump):
            break
        jump = further
    reached[jump[reached]] = True
    return starts[reached] if entry is not None else ends[jump]


def _reachable(candidates: DataFrame) -> DataFrame:
    """File and start of the candidates that a chain of records from the start of their file reaches."""
    links = stored(
        candidates.where("stated IS NOT NULL").select("file", "start", (F.col("start") + F.col("stated")).alias("end"), F.floor(F.col("start") / PART_BYTES).alias("part")),
        "archive-links",
    )
    most = links.agg(F.max("part")).first()[0] or 0

    def leave(table: pa.Table) -> pa.Table:
        starts, ends = (table.column(c).to_numpy() for c in ("start", "end"))
        return pa.table({"file": table.column("file"), "start": table.column("start"), "exit": pa.array(_follow(starts, ends, None))})

    entries = links.where("start = 0").select("file", F.col("start").alias("entry"))
    if most:
        jumps = stored(links.groupBy("file", "part").applyInArrow(leave, "file string, start long, exit long"), "archive-jumps")
        for _ in range(int(most).bit_length()):  # each round doubles the parts that are passed
            new = entries.join(jumps.withColumnRenamed("start", "entry"), ["file", "entry"]).select("file", F.col("exit").alias("entry"))
            entries = stored(entries.union(new).distinct(), "archive-entries")
            onward = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("onward"))
            jumps = stored(jumps.join(onward, ["file", "exit"], "left").select("file", "start", F.coalesce("onward", "exit").alias("exit")), "archive-jumps")
    # The end of a file is an exit, but no record begins there.
    entered = links.select("file", "part", F.col("start").alias("entry")).join(entries, ["file", "entry"], "left_semi")

    def stay(table: pa.Table) -> pa.Table:
        starts, ends = (table.column(c).to_numpy() for c in ("start", "end"))
        on = _follow(starts, ends, table.column("entry")[0].as_py())
        return pa.table({"file": pa.array([table.column("file")[0].as_py()] * len(on), pa.string()), "start": pa.array(on, pa.int64())})

    return links.join(entered, ["file", "part"]).groupBy("file", "part").applyInArrow(stay, "file string, start long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives at `path`: page, type, the page it refers to, and size and SHA-1 of the full payload."""
    candidates = _candidates(spark, path)
    records = stored(_reachable(candidates), "archive-records")
    found = stored(candidates.join(records, ["file", "start"]), "archive-found")
    columns = [name for name, _, _ in RECORD]
    every = found.where(F.col("stated") <= F.col("size")).select(*columns)
    # A record that is longer than its stretch goes on in the stretches up to its end, which are read again.
    cut = found.where(F.col("stated") > F.col("size")).select("file", F.col("start").alias("record"), (F.col("start") + F.col("stated")).alias("end"))
    if not cut.isEmpty():
        pieces = candidates.join(cut, "file").where("start >= record AND start < end").select("file", "split", "inside", "record", "start")
        content = _stretches(spark, path, [("content", "binary", pa.binary())], lambda x: (x,))
        parts = content.join(stored(pieces, "archive-pieces"), ["file", "split", "inside"])
        whole = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "content"))).alias("parts"))

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [parse(OPENING.join(p))[1] for p in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], c[2]) for i, c in enumerate(RECORD)], columns)

        every = every.union(whole.select("parts.content").mapInArrow(join, ", ".join(f"{n} {k}" for n, k, _ in RECORD)))
    every = stored(every, "archive-index")
    full = every.where("record_type = 'response'").select(F.col("page_id").alias("of"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    joined = every.join(stored(full.join(every.select(F.col("refers_to").alias("of")).distinct(), "of", "left_semi").dropDuplicates(["of"]), "archive-shared"), F.col("refers_to") == F.col("of"), "left")
    return joined.select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and index the archives."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    return read_archives(spark, path)
