"""Aligned tokens against the tokenizer libraries and a plain loop over their byte offsets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aeris.llm import alignment
from aeris.llm.byte_bpe import byte_letters
from aeris.llm.words import tokenizer_file

FILES = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]


def _expected(texts):
    one, other = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
    spell = lambda piece: bytes([int(piece[1:-1], 16)]) if piece.startswith("<0x") and piece.endswith(">") else piece.replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        spelled = [[b"".join(of[x] for x in one.id_to_token(i)) for i in a], [spell(other.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            found.append(([], 0, 0))
            continue
        groups, i, j, left, right = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if left <= right and i < len(a):
                groups[-1][0].append(a[i])
                left, i = left + len(spelled[0][i]), i + 1
            else:
                groups[-1][1].append(b[j])
                right, j = right + len(spelled[1][j]), j + 1
            if left == right:
                counts[groups[-1][0][-1], groups[-1][1][-1]] += 1
                groups.append(([], []))
        found.append((groups[:-1], len(a), len(b)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for groups, n_a, n_b in found:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        own = [counts[link] for link in links]
        yield n_a, n_b, len(groups), len(links), sum(n == best[b] for n, (_, b) in zip(own, links, strict=True)), sum(own), hashlib.sha256(text.encode()).hexdigest() if groups else ""


@pytest.mark.parametrize("size", [7, 1 << 16])
def test_alignment_equals_the_libraries(spark, size, monkeypatch):
    monkeypatch.setattr(alignment, "RANGE_BYTES", size)
    monkeypatch.setattr(alignment, "COMPOSED", 16)
    draw = random.Random(size)
    words = ["the", "weather", "int", "{\r\n", "é", "梦想", "😀", "<|endoftext|>", "  ", "\n", "don't", "unbelievably", "２０", "x" * 30, "\x00", "</s>", "<0x41>"]
    # Made-up texts: empty, white space only, special strings, the letter for a space, no space at all, repeated rows.
    texts = [None, "", " ", "\n\n ", "a", "a▁b", "foo bar", "foo bar", "梦" * 500, "ab" * 400]
    texts += ["".join(draw.choice(words) + draw.choice(["", " ", " ", "\t"]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, one string, row int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.report(alignment.align(docs, *FILES)).collect()}
    for i, expected in enumerate(_expected(texts)):
        assert found[i] == expected, repr(texts[i])
    assert len(found) == len(texts)


def test_ranges_cover_a_text_and_spare_long_words():
    text = ("ab " * 40 + "c" * 500 + " de" * 40).encode()
    ranges = alignment.byte_ranges(alignment.np.frombuffer(text, dtype="u1"), 32)
    assert [r[0] for r in ranges[1:]] == [r[1] for r in ranges[:-1]] and (ranges[0][0], ranges[-1][1]) == (0, len(text))
    assert sum(last - first for _, _, first, last in ranges) < 2 * len(text)


def test_alignment_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.report(alignment.align(docs, *FILES)).count() == 0
