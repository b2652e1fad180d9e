"""Encode texts to byte-level BPE token ids and decode ids to text.

The vocabulary is a tokenizer file in the JSON format of the tokenizers library. Ids agree with that
library's `encode(text, add_special_tokens=False)`, texts with its `decode(ids, skip_special_tokens=False)`.

Texts are cut into words, equal words of a slice are merged once (see `merging`), and the ids of a
text are gathered from those of its words. Ids travel packed, four little-endian bytes each, so that a
text of any length is one binary value and Spark's own functions count, hash and store it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.merging import PairRanks, merge_words
from aeris.llm.words import SPACES, WordMemory, gather, running, slices, split_words, text_bytes, tokenizer_file
from aeris.sources.tables import read_table

#: How byte-level vocabularies cut text before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?=\p{White_Space}|$)|\p{White_Space}+"
)


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """One vocabulary, ready to encode and decode Arrow columns. Small enough to send to every task."""

    _pieces = regex.compile(PIECES)

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.ending = spec["model"]["end_of_word_suffix"] or ""
        self.byte_ids = np.array([vocabulary[x] for x in letters], dtype=np.int32)
        self.last_byte_ids = np.array([vocabulary[x + self.ending] for x in letters], dtype=np.int32)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in merges]
        ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], dtype=np.int64)
        self.pairs = PairRanks(ids[:, 0], ids[:, 1], np.arange(len(ids), dtype=np.int32), ids[:, 2])
        of = {letter: b for b, letter in enumerate(letters)}
        spelled = {i: bytes(of[x] for x in token.removesuffix(self.ending)) for token, i in vocabulary.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_bounds = running(np.array([len(t) for t in tokens]))
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.remember(1 << 19)

    def remember(self, words: int) -> None:
        """Keep the ids of this many words at most."""
        self._known = WordMemory(self._encode_words, words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where those of each text begin and end."""
        words = split_words(texts)
        ids, starts, counts = self._known.find(words.distinct)
        lengths = counts[words.codes]
        return gather(ids, starts[words.codes], lengths), running(lengths)[words.bounds]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one word after the other, and their number by word."""
        joint = self._joint(words)
        for token in self.special:
            joint &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        pieces, per_word = self._cut(words.filter(pa.array(joint)))
        alone = [self._cut_one(w) for w in words.filter(pa.array(~joint)).to_pylist()]
        per_word = np.concatenate((per_word, [len(x) for x in alone])).astype(np.int64)
        others = pa.array([x for word in alone for x in word], pa.large_string())
        found = pa.concat_arrays([pieces, others]).dictionary_encode()
        ids, counts = self._merge(found.dictionary)
        codes = found.indices.to_numpy(zero_copy_only=False)
        at = running(counts[codes])[running(per_word)]  # of the joint words, then of those cut alone
        place = np.empty(len(words), dtype=np.int64)
        place[np.concatenate((np.flatnonzero(joint), np.flatnonzero(~joint)))] = np.arange(len(words))
        lengths = np.diff(at)[place]
        return gather(gather(ids, running(counts)[:-1][codes], counts[codes]), at[:-1][place], lengths), lengths

    def _joint(self, words: pa.Array) -> np.ndarray:
        """Words with white space at the front and none at the end can be cut as one text: no piece spans two."""
        data, at = text_bytes(words)
        joint = np.diff(at) > 0
        joint[joint] = SPACES[data[at[:-1][joint]]]
        return joint & pc.equal(pc.utf8_rtrim_whitespace(words), words).to_numpy(zero_copy_only=False)

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of joint words in order, and their number by word."""
        data, at = text_bytes(words)
        pieces = self._pieces.findall(data[at[0] : at[-1]].tobytes().decode())
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)))
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))
        return pa.array(pieces, pa.large_string()), np.diff(np.searchsorted(piece_ends, word_ends) + 1, prepend=0)

    def _cut_one(self, word: str) -> list[str]:
        parts = self._special.split(word) if self.special else [word]
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else self._pieces.findall(self._fold(part)))]

    def _fold(self, text: str) -> str:
        return text

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(pieces)
        data, lengths = data[at[0] : at[-1]], np.diff(at)
        letters = self.byte_ids[data]
        last = (at[1:] - at[0] - 1)[lengths > 0]
        letters[last] = self.last_byte_ids[data[last]]
        ids, counts = merge_words(letters, lengths, self.pairs)
        for token, own in self.special.items():
            # The cut never leaves the text of a special token as an ordinary piece.
            for i in np.flatnonzero(pc.equal(pieces, token).to_numpy(zero_copy_only=False)):
                begin = counts[:i].sum()
                ids = np.concatenate((ids[:begin], [np.int32(own)], ids[begin + counts[i] :]))
                counts[i] = 1
        return ids, counts

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = np.diff(self.token_bounds)[ids]
        data = gather(self.token_bytes, self.token_bounds[:-1][ids], lengths).tobytes()
        at = running(lengths)[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


class WordBpe(ByteBpe):
    """A vocabulary with word endings. It drops white space and folds letters before it cuts."""

    def __init__(self, definition: str):
        super().__init__(definition)
        steps = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split").replace(r"\s", r"\p{White_Space}")
        self._pieces = regex.compile(rf"\n|{pattern}")

    def _joint(self, words: pa.Array) -> np.ndarray:
        return np.ones(len(words), dtype=bool)

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
        data, at = text_bytes(pc.binary_join_element_wise(pc.ascii_trim(words, " \t\n\v\f\r"), end, nothing))
        found = pa.array(self._pieces.findall(self._fold(data[at[0] : at[-1]].tobytes().decode())), pa.large_string())
        ends = pc.equal(found, "\n").to_numpy(zero_copy_only=False)
        return found.filter(pa.array(~ends)), np.diff(np.cumsum(~ends)[ends], prepend=0)

    def _cut_one(self, word: str) -> list[str]:
        return [x for x in super()._cut_one(word) if x != "\n"]

    def _fold(self, text: str) -> str:
        # Letter by letter: a sigma at the end of a word is folded like any other.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of ids as binary values, four little-endian bytes for each id."""
    data = pa.py_buffer(np.ascontiguousarray(ids, dtype="<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), data]).cast(pa.binary())


def load(path: str) -> ByteBpe:
    """Read a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return (WordBpe if json.loads(definition)["model"]["end_of_word_suffix"] else ByteBpe)(definition)


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key` and `ids`, its packed token ids.

    A NULL or empty text has no ids (an empty value, not NULL). Repeated rows and NULL keys stay as they
    are, other columns are not read, and an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(load(vocabulary))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                ids = packed(*model.value.encode(texts))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(start, len(texts)), ids], ["key", "ids"])
                start += len(texts)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row for each row of packed ids: `key`, the `ids` as they came, and `text`. NULL ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(load(vocabulary))
    rows = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids").cast(pa.large_binary())
            start = 0
            for part in slices(column.view(pa.large_string())):
                data, at = text_bytes(part)
                texts = model.value.decode(data[at[0] : at[-1]].view("<u4"), (at - at[0]) // 4)
                own = batch.slice(start, len(part))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])
                start += len(part)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, text string").withColumnRenamed("key", key)


def encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report the number of tokens and the digest of both sides.

    Comparing `decoded_sha256` with the digest of the stored text proves that the encoding lost nothing.
    `vocabulary` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
