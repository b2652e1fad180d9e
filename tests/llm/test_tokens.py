"""Token ids, counts and stores agree with the tokenizer libraries on texts that are hard to cut."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aeris.llm import byte_bpe, range_coding, token_counts, token_files
from aeris.llm.words import slices, tokenizer_file

# Made-up texts: empty, white space of all kinds, special strings, long words, repeated rows.
ODD = [
    "", None, " ", "a  b", "a  b", "don't  we'll\n\n x\t\t", "foo<|endoftext|> bar", "a  <|endoftext|>b", "<|startoftext|>\n<|endoftext|> ",
    "int main() {\r\n  return 0;\r\n}\r\n", "a;\r b;\r\r\n\tc\t;\r", "{\r\n\r\n}\v x\f", "　a b　 c", "é" * 200 + " z", "ab" * 3000, "​ x", "\x85 y", "a\x1c b", "\x00", "😀 👩‍👩‍👧", "ΑΣ ΣΑΣ", "İstanbul", "a ́b", "foo▁ bar", "a ▁▁ b", " " * 300, "😀é" * 60,
]


def _texts() -> list[str | None]:
    draw = random.Random(1)
    return ODD + ["".join(draw.choice(" \n\t\r;{}'sabét　,.1<|>é▁Σ梦") for _ in range(draw.randint(0, 40))) for _ in range(500)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with keys, and a second column called ids that must not matter."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(_texts())], "doc_id long, text string, ids string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    model, library = byte_bpe.load(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for part in slices(pa.array(_texts()), 2000):
        ids, bounds = model.encode(part)
        for i, text in enumerate(part.to_pylist()):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_decoding_returns_the_text(spark, docs):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()}
    assert all(found[i].text == (t or "") for i, t in enumerate(_texts())) and len(found) == len(_texts())
    assert byte_bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(_texts()):
        assert (found[i].n_bytes, found[i].n_tokens) == (len((text or "").encode()), len(library.encode(text or ""))), repr(text)


@pytest.mark.parametrize("size", [0, 1, 2, 31, 33, 40_000])
@pytest.mark.parametrize("most", [1, 2, 300, 49_408, 2**31])
def test_range_coding_round_trip(size, most):
    ids = (np.random.default_rng(size).zipf(1.3, size) % most).astype("u4")
    assert np.array_equal(range_coding.decode(range_coding.encode(ids)), ids)


def test_range_coding_notices_damage():
    coded = range_coding.encode(np.arange(50_000, dtype="u4") % 977)
    coded.words[100] ^= 1  # deliberately corrupted for the test
    with pytest.raises(ValueError, match="checksum"):
        range_coding.decode(coded)


def test_stores_keep_order_and_places(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    token_files.write_token_files(docs, f"{scratch}/store", tokenizer_file("word_bpe_49k.json"), end_id=1)
    library, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    found = token_files.read_token_files(spark, f"{scratch}/store").orderBy("key").collect()
    for row, text in zip(found, _texts(), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row.start, zlib.crc32(row.ids), hashlib.sha1(row.ids).digest()) == (start, zlib.crc32(ids), hashlib.sha1(ids).digest())
        start += len(ids) // 4
