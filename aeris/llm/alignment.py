"""Align the tokens of two vocabularies over the same texts.

Both token sequences of a text cover the same bytes. Places where a token of each ends cut them into groups:
the smallest runs of tokens that spell the same bytes in both vocabularies. The last two tokens of a group are
linked, and how often two ids are linked in the whole corpus tells which ids stand for each other.

A fragment holds the tokens that end in one byte range, each marked if a token of the other vocabulary ends
with it. Tokens up to the first mark are the open prefix, those between marks closed groups, those behind the
last mark the open suffix. Fragments of neighbouring ranges compose by joining them: an open suffix and the open
prefix behind it become one group. Joining is associative, so the fragments of a very long text are made in
separate tasks and composed in a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.byte_bpe import load, packed
from aeris.llm.merging import merge_words
from aeris.llm.token_counts import SPACE, PieceCounter
from aeris.llm.words import SPACES, WordMemory, gather, running, slices, split_words, text_bytes, tokenizer_file
from aeris.session import stored
from aeris.sources.tables import read_table

#: Bytes of text encoded at once, and words that each vocabulary remembers, so that two vocabularies fit one worker.
SLICE_BYTES = 1 << 20
REMEMBERED = 100_000
#: Texts of more bytes are cut into ranges of this size.
RANGE_BYTES = 1 << 16
#: Fragments composed at once; four rounds reach the longest text that a column can hold.
COMPOSED = 16
ROUNDS = 4


class PieceEncoder(PieceCounter):
    """A SentencePiece vocabulary that gives ids instead of counts."""

    def __init__(self, model: bytes):
        super().__init__(model)
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        single = [i for i in range(len(spelled)) if library.is_byte(i)]
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.byte_ids[[int(spelled[i][1:-1], 16) for i in single]] = single
        self.token_lengths = np.array([len(p.replace(SPACE, " ").encode()) for p in spelled])
        self.token_lengths[single] = 1
        self._known = WordMemory(self._encode_words, REMEMBERED)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(words)
        points = np.frombuffer(data[at[0] : at[-1]].tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        letters = self.letters[points]
        ids, counts = merge_words(letters, pc.utf8_length(words).to_numpy(zero_copy_only=False), self.pairs)
        unknown = ids < 0
        if unknown.any():  # letters outside the vocabulary never merge, so they are still in order
            own = points[letters < 0]
            spread = np.ones(len(ids), dtype=np.int64)
            spread[unknown] += (own > 0x7F).astype(np.int64) + (own > 0x7FF) + (own > 0xFFFF)
            counts = np.diff(running(spread)[running(counts)])
            unknown, ids = np.repeat(unknown, spread), np.repeat(ids, spread)
            ids[unknown] = self.byte_ids[np.frombuffer(own.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where those of each text begin and end."""
        words = split_words(texts, self.spaces)
        ids, starts, counts = self._known.find(words.distinct)
        lengths = counts[words.codes]
        return gather(ids, starts[words.codes], lengths), running(lengths)[words.bounds]


class Aligner:
    """Two vocabularies, ready to cut texts that begin with a space into fragments."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.one = load(byte_vocabulary)
        self.one.special = {}  # their strings are plain text here
        self.one.remember(REMEMBERED)
        self.one_lengths = np.diff(self.one.token_bounds)
        with open(piece_model, "rb") as file:
            self.other = PieceEncoder(file.read())

    def fragments(self, texts: pa.Array, low: np.ndarray, high: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Marked tokens of both vocabularies that end behind byte `low` of each text and not behind byte `high`.

        A token is its id times two, plus one where the other vocabulary has an end too.
        """
        _, at = text_bytes(texts)
        at = at - at[0]
        ids, bounds, ends = [], [], []
        for model, lengths in ((self.one, self.one_lengths), (self.other, self.other.token_lengths)):
            own, own_bounds = model.encode(texts)
            ids.append(own)
            bounds.append(own_bounds)
            ends.append(np.cumsum(lengths[own]))
        out = []
        for k in (0, 1):
            ending = np.zeros(at[-1] + 1, dtype=bool)
            ending[ends[1 - k]] = True
            text = np.repeat(np.arange(len(texts)), np.diff(bounds[k]))
            inside = (ends[k] > (at[:-1] + low)[text]) & (ends[k] <= (at[:-1] + high)[text])
            marked = ids[k].astype(np.int64) * 2 + ending[ends[k]]
            out.append(packed(marked[inside], running(np.bincount(text[inside], minlength=len(texts)))))
        return out[0], out[1]


def byte_ranges(data: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
    """Cut a text into ranges of about `size` bytes, each with the whole words around it: low, high, first, last.

    Both vocabularies cut words where a space follows another character, so the words from `first` to `last`
    give all tokens that end in the range. A range never ends inside a word longer than `size`.
    """
    safe = np.concatenate(([0], np.flatnonzero((data[1:] == 0x20) & ~SPACES[data[:-1]]) + 1, [len(data)]))
    edges = [0]
    while edges[-1] < len(data):
        edge = min(edges[-1] + size, len(data))
        before, behind = safe[np.searchsorted(safe, edge, side="right") - 1], safe[np.searchsorted(safe, edge)]
        edges.append(int(behind if behind - before > size else edge))
    return [
        (low, high, int(safe[np.searchsorted(safe, low, side="right") - 1]), int(safe[np.searchsorted(safe, high)]))
        for low, high in zip(edges[:-1], edges[1:], strict=True)
    ]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            low, high, first, last = np.array(byte_ranges(data, RANGE_BYTES)).T
            texts = [data[a:b].tobytes().decode() for a, b in zip(first, last, strict=True)]
            own = batch.select(["row", "key"]).take(pa.array([k] * len(texts)))
            columns = [*own.columns, pa.array(np.arange(len(texts)), pa.int32()), pa.array(low - first), pa.array(high - first), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "key", "range", "low", "high", "text"])


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key` and its tokens in both vocabularies, `one` and `other`.

    Tokens are packed as four little-endian bytes each: the id times two, plus one at the end of a group. NULL
    and empty texts have no tokens (empty values), and neither have texts with the letter U+2581, which the
    second vocabulary cannot tell from a space. Repeated rows and NULL keys stay as they are, other columns are
    not read, and an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(Aligner(byte_vocabulary, piece_model))
    opened = F.when((F.length(text) > 0) & ~F.contains(F.col(text), F.lit(SPACE)), F.concat(F.lit(" "), F.col(text))).otherwise("")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), opened.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                own = batch.slice(start, len(texts)).drop_columns(["text", "low", "high"])
                low, high = (batch.column(c).slice(start, len(texts)).to_numpy(zero_copy_only=False) for c in ("low", "high"))
                tokens = model.value.fragments(texts, low, high)
                yield pa.RecordBatch.from_arrays([*own.columns, *tokens], [*own.schema.names, "one", "other"])
                start += len(texts)

    whole = rows.where(F.octet_length("text") <= RANGE_BYTES).select("key", F.lit(0).cast("long").alias("low"), F.octet_length("text").cast("long").alias("high"), "text")
    whole = whole.mapInArrow(run, f"key {kind}, one binary, other binary")
    ranges = rows.where(F.octet_length("text") > RANGE_BYTES).mapInArrow(_cut, f"row long, key {kind}, range int, low long, high long, text string")
    parts = ranges.repartition("row", "range").mapInArrow(run, f"row long, key {kind}, range int, one binary, other binary")
    joined = lambda name: F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part[name])).alias(name)
    for _ in range(ROUNDS):
        group = parts.groupBy("row", F.floor(F.col("range") / COMPOSED).cast("int").alias("to"))
        parts = group.agg(F.first("key").alias("key"), F.array_sort(F.collect_list(F.struct("range", "one", "other"))).alias("parts"))
        parts = parts.select("row", "key", F.col("to").alias("range"), joined("one"), joined("other"))
    return whole.unionByName(parts.select("key", "one", "other")).withColumnRenamed("key", key)


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[np.ndarray], list[np.ndarray]]]:
    """Parts of a batch of aligned texts: first row, rows, and the marked tokens and their bounds in both vocabularies."""
    one, other = (batch.column(c).cast(pa.large_binary()).view(pa.large_string()) for c in ("one", "other"))
    start = 0
    for part in slices(one):
        marked, bounds = [], []
        for column in (part, other.slice(start, len(part))):
            data, at = text_bytes(column)
            marked.append(data[at[0] : at[-1]].view("<u4").astype(np.int64))
            bounds.append((at - at[0]) // 4)
        yield start, len(part), marked, bounds
        start += len(part)


def _links(marked: list[np.ndarray]) -> np.ndarray:
    """The two ids at the end of every group, in one number."""
    one, other = (m[m & 1 == 1] >> 1 for m in marked)
    return (one << 32) | other


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for _, _, marked, _ in _tokens(batch):
            new, n = np.unique(_links(marked), return_counts=True)
            links, place = np.unique(np.concatenate((links, new)), return_inverse=True)
            counts = np.bincount(place, weights=np.concatenate((counts, n)), minlength=len(links)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: `link` (the first vocabulary's id in the upper half) and `n`.

    Linked tokens end together, so one spells the end of the other. A pair needs a token and one of its endings:
    there are never more pairs than bytes in both vocabularies, about half a million, however large the corpus.
    """
    return aligned.select("one", "other").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def group_texts(marked: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, `ids,ids|ids,ids;`, and the place behind each token of the second vocabulary."""
    closing = [m & 1 for m in marked]
    sizes = [np.diff(np.flatnonzero(c), prepend=-1) for c in closing]
    group = [np.repeat(np.arange(len(s)), s) for s in sizes]
    before = [running(s) for s in sizes]
    order = np.empty(len(marked[0]) + len(marked[1]), dtype=np.int64)
    places = [np.arange(len(marked[0])) + before[1][group[0]], np.arange(len(marked[1])) + before[0][group[1] + 1]]
    for k, end in enumerate((1, 2)):
        order[places[k]] = (marked[k] >> 1) * 3 + closing[k] * end
    ids, found = np.unique(order, return_inverse=True)
    written = pa.array([f"{i // 3}{',|;'[i % 3]}" for i in ids.tolist()], pa.large_string())
    data, at = text_bytes(written.take(pa.array(found)))
    return data, at[places[1] + 1]


def alignment_report(spark: SparkSession, data_dir: str, byte_vocabulary: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Align every document and score its links by how common they are in the whole corpus.

    `n_best` counts the links that are the most common ones of their id in the second vocabulary, `count_sum` adds
    up how often each link occurs in the corpus. The vocabularies default to byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents")
    aligned = stored(align(docs, byte_vocabulary or tokenizer_file("byte_bpe_50k.json"), piece_model or tokenizer_file("piece_bpe_32k.model")), "aligned-tokens")
    return report(aligned)


def report(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sizes, scores and the digest of the groups of every aligned text."""
    table = link_counts(aligned).orderBy("link").toArrow()
    links, counts = (table.column(c).to_numpy() for c in ("link", "n"))
    best = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(best, links & 0xFFFFFFFF, counts)
    known = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == best[links & 0xFFFFFFFF]))
    rows = aligned.select(F.col(key).alias("key"), "one", "other")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, most = known.value
        for batch in batches:
            for start, size, marked, bounds in _tokens(batch):
                place = np.searchsorted(links, _links(marked))
                ends = running(marked[1] & 1)[bounds[1]]
                sums = [np.diff(running(values[place])[ends]) for values in (counts, most)]
                data, behind = group_texts(marked)
                at = np.concatenate(([0], behind))[bounds[1]].tolist()
                digests = [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(at[:-1], at[1:], strict=True)]
                groups = np.diff(ends)
                numbers = [np.diff(bounds[0]), np.diff(bounds[1]), groups, groups, sums[1], sums[0]]
                columns = [batch.column("key").slice(start, size), *(pa.array(n, pa.int64()) for n in numbers), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {', '.join(f'{n} long' for n in names[1:-1])}, groups_sha256 string").withColumnRenamed("key", key)
