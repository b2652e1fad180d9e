"""Word shingles and MinHash signatures of whole texts, with whole-array operations.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text's set holds
its distinct runs of `size` consecutive words; a text with fewer words has its whole sequence as the
only member, a text without words has an empty set. Members are 48-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aeris.llm.words import SPACES, running, text_bytes

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
LOWER += np.uint64(1)

_STEP = np.uint64(0xD6E8FEB86659FD93)
_MEMBER_BITS = np.uint64(16)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(most: int) -> np.ndarray:
    powers = np.full(max(most, 1), _STEP, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in order, and where the words of each text begin and end."""
    data, at = text_bytes(texts)
    data, at = data[at[0] : at[-1]], at - at[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    letter = ~SPACES[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = at[(at > 0) & (at < len(data))]
    begins[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    lengths = stops - starts
    letters = np.flatnonzero(letter)
    places = np.arange(len(letters)) - np.repeat(running(lengths)[:-1], lengths)
    values = LOWER[data[letters]] * _powers(int(lengths.max(initial=0)))[places]
    hashes = np.add.reduceat(values, running(lengths)[:-1]) if len(starts) else np.zeros(0, np.uint64)
    return mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The members of each text's set in ascending order, one text after the other, and their bounds."""
    if len(texts) > 65536:
        parts = [shingle_sets(texts.slice(i, 65536), size) for i in range(0, len(texts), 65536)]
        return np.concatenate([m for m, _ in parts]), running(np.concatenate([np.diff(b) for _, b in parts]))
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    joined = words.copy()
    whole = np.repeat(counts < size, counts)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - place
    for k in range(1, size):
        # Shingles of a full run of words; in shorter texts only the first word's shingle counts.
        on = np.flatnonzero(left > k)
        joined[on] = mix(joined[on] + words[on + k] * np.uint64(2 * k + 1))
    keep = np.where(whole, place == 0, left >= size)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[keep]
    members = np.sort((text << np.uint64(48)) | (joined[keep] >> _MEMBER_BITS))
    if len(members):
        members = members[np.concatenate(([True], members[1:] != members[:-1]))]
    ends = np.append(np.searchsorted(members, np.arange(len(counts), dtype=np.uint64) << np.uint64(48)), len(members))
    return members & np.uint64((1 << 48) - 1), ends


def signatures(members: np.ndarray, bounds: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """MinHash signature of each set, `hashes` 32-bit values; all ones for an empty set."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, size=(hashes, 2), dtype=np.uint64)
    out = np.full((len(bounds) - 1, hashes), 2**32 - 1, dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    spread = mix(members)
    start = 0
    while start < len(full):  # parts that fit a processor's cache
        stop = max(start + 1, int(np.searchsorted(bounds[full], bounds[full[start]] + 65536)))
        own = full[start:stop]
        values = spread[bounds[own[0]] : bounds[own[-1] + 1]]
        starts = bounds[own] - bounds[own[0]]
        for k, (factor, shift) in enumerate(factors):
            hashed = ((values * (factor | np.uint64(1)) + shift) >> np.uint64(32)).astype(np.uint32)
            out[own, k] = np.minimum.reduceat(hashed, starts)
        start = stop
    return out
