"""Count the SentencePiece BPE tokens of texts without encoding most of their words.

Before the corpus is read, every string of the vocabulary is merged on its own. Those that end as one
token are proved: wherever such a string stands as a whole word, it is that one token. Words of the
corpus are looked up among the proved strings first, and only the rest are merged. Counts equal the
length of the library's `encode(text)` without begin and end tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeris.llm.merging import PairRanks, merge_words
from aeris.llm.words import SPACES, running, slices, split_words, text_bytes, tokenizer_file
from aeris.sources.tables import read_table

#: The visible letter that pieces use for a space.
SPACE = "▁"


def opening_spaces(strings: list[str]) -> np.ndarray:
    """Marks the white space before which a text can be cut, as no string of the vocabulary reaches over such a cut."""
    opening = SPACES.copy()
    pairs = {(p[k - 1], p[k]) for p in strings for k in range(1, len(p)) if p[k] < "\x80" and SPACES[ord(p[k])]}
    while spanned := {b for a, b in pairs if opening[ord(b)] and not (a < "\x80" and opening[ord(a)])}:
        opening[[ord(b) for b in spanned]] = False
    return opening


class PieceCounter:
    """One vocabulary, ready to count. It must keep white space as it is and break unknown letters into bytes."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        whole = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        pieces = {library.id_to_piece(i): i for i in whole}
        if library.encode("a  b ", out_type=str)[-1] != SPACE or any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this vocabulary joins or drops spaces, so words cannot be counted one by one")
        if any(x not in pieces for p in pieces for x in p):
            raise ValueError("this vocabulary has letters inside its pieces that are no pieces themselves")
        letters = [p for p in pieces if len(p) == 1]
        self.letters = np.full(0x110000, -1, dtype=np.int32)
        self.letters[[ord(x) for x in letters]] = [pieces[x] for x in letters]
        self.letters[ord(" ")] = self.letters[ord(SPACE)]
        order = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in whole}, reverse=True))}
        pairs = [
            (pieces[p[:k]], pieces[p[k:]], order[library.get_score(i)], i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        ]
        left, right, rank, merged = np.array(pairs, dtype=np.int64).T
        self.pairs = PairRanks(left, right, rank.astype(np.int32), merged)
        spelled = [p.replace(SPACE, " ") for p in pieces]
        self.spaces = opening_spaces(spelled)
        strings = pa.array(spelled, pa.large_string())
        self.proved = strings.filter(pa.array(self._merged(strings) == 1))

    def _merged(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word, by merging it."""
        data, at = text_bytes(words)
        points = np.frombuffer(data[at[0] : at[-1]].tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        letters = self.letters[points]
        _, counts = merge_words(letters, lengths, self.pairs)
        unknown = letters < 0
        if unknown.any():  # each becomes one token for each of its bytes
            more = (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            word = np.repeat(np.arange(len(lengths)), lengths)
            counts += np.bincount(word[unknown], weights=more[unknown], minlength=len(lengths)).astype(np.int64)
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        filled = pc.greater(pc.binary_length(texts), 0)
        opened = pc.if_else(filled, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())), texts)
        words = split_words(pc.replace_substring(opened, SPACE, " "), self.spaces)
        counts = np.ones(len(words.distinct), dtype=np.int64)
        rest = pc.invert(pc.is_in(words.distinct, value_set=self.proved))
        counts[rest.to_numpy(zero_copy_only=False)] = self._merged(words.distinct.filter(rest))
        return np.diff(running(counts[words.codes])[words.bounds])


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `key`, `n_bytes` of the text in UTF-8 and `n_tokens`.

    A NULL or empty text has none of either. Repeated rows and NULL keys stay as they are, other columns
    are not read, and an empty table gives an empty result.
    """
    with open(model, "rb") as file:
        counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(file.read()))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch.column("text")):
                columns = [
                    batch.column("key").slice(start, len(texts)),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array(counter.value.count(texts), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "n_tokens"])
                start += len(texts)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Size every document against a context window: bytes, tokens, and whether it exceeds `limit` tokens.

    `model` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    counts = count_tokens(read_table(spark, data_dir, "documents"), model or tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
