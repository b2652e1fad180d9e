"""Split the texts of an Arrow column into words with whole-array operations.

A word here keeps the white space before it, so the words of a text join back to exactly that text.
Equal words of a slice are found once, and per-word work runs on the distinct ones only.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space and 0x09 to 0x0D.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about `most_bytes` each; one longer text is a part of its own.

    NULL texts become empty. Every text stays whole.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    at = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, side="right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array without NULLs, and the offsets of its texts in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), at


@dataclass(frozen=True)
class Words:
    """The words of several texts: `distinct[codes[bounds[i]:bounds[i + 1]]]` joins to text i."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, spaces: np.ndarray = SPACES) -> Words:
    """Cut each text wherever white space follows a character that is none. `spaces` marks the bytes that count as white space."""
    data, at = text_bytes(texts)
    low, high = int(at[0]), int(at[-1])
    data, at = data[low:high], at - low
    space = spaces[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[at] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, at)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    found = words.dictionary_encode()
    return Words(found.dictionary, found.indices.to_numpy(zero_copy_only=False), bounds)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`values[starts[i]:starts[i] + lengths[i]]` of every i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    if not total:
        return values[:0]
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def running(lengths: np.ndarray) -> np.ndarray:
    """0 and the running sums of `lengths`: where each of consecutive runs begins, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


class WordMemory:
    """Results of work on words, kept so that a word that many slices share is worked on once.

    `work` takes distinct words and returns their values one after the other, and the number of values of
    each word. Beyond `most` words the memory starts anew, so it stays small however many words come.
    """

    def __init__(self, work: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: int = 1 << 19):
        self._work, self._most = work, most
        self._words: pa.Array | None = None

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values, and for each word where its own begin in them and how many they are."""
        if self._words is None or len(self._words) > self._most:
            self._words = words.slice(0, 0)
            self._values, self._bounds = self._work(self._words)[0], np.zeros(1, np.int64)
        at = pc.index_in(words, value_set=self._words)
        if at.null_count:
            new = words.filter(at.is_null())
            at = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
            at[at < 0] = np.arange(len(self._words), len(self._words) + len(new))
            values, counts = self._work(new)
            self._values = np.concatenate((self._values, values))
            self._bounds = np.concatenate((self._bounds, self._bounds[-1] + np.cumsum(counts)))
            self._words = pa.concat_arrays([self._words, new])
        else:
            at = at.to_numpy(zero_copy_only=False)
        return self._values, self._bounds[at], self._bounds[at + 1] - self._bounds[at]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
