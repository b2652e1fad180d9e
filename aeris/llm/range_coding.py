"""A static range asymmetric numeral system for token ids, over whole arrays.

A segment of ids shares one frequency table. It is cut into blocks; in a block, id t belongs to lane
t mod LANES, and every lane is a coder of its own. The blocks are independent: each has a checkpoint
(the final states of its lanes and the place of its words) and a checksum, so any of them can be
decoded alone. All lanes of all blocks take each step together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from aeris.llm.words import running

LANES = 32
STEPS = 1024
#: States stay at or above this value; a state that falls below takes in one more 32-bit word.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Segment:
    """Encoded ids: what a reader needs, as arrays that store as plain bytes."""

    size: int  # number of ids
    symbols: np.ndarray  # the distinct ids, uint32
    frequencies: np.ndarray  # their shares of 2 ** bits, uint32
    states: np.ndarray  # checkpoints: one state for each lane and block, uint64
    word_counts: np.ndarray  # words of each block, uint32
    words: np.ndarray  # the words of all blocks, uint32
    checksums: np.ndarray  # CRC-32 of the ids of each block, uint32


def _bits(symbols: int) -> np.uint64:
    return np.uint64(max(16, int(np.ceil(np.log2(max(symbols, 1)))) + 3))


def _shape(size: int) -> tuple[int, int]:
    """Number of blocks, and steps that each takes."""
    blocks = max(1, -(-size // (LANES * STEPS)))
    return blocks, -(-size // (LANES * blocks))


def _checksums(ids: np.ndarray, per_block: int) -> np.ndarray:
    return np.array([zlib.crc32(ids[i : i + per_block]) for i in range(0, max(len(ids), 1), max(per_block, 1))], dtype=np.uint32)


def _by_step(padded: np.ndarray, blocks: int, steps: int) -> np.ndarray:
    """The ids that all lanes of all blocks take at each step, next to each other in memory."""
    return np.ascontiguousarray(padded.reshape(blocks, steps, LANES).swapaxes(0, 1)).reshape(steps, blocks * LANES)


def _histogram(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, each id's place among them, and their counts."""
    if len(ids) and ids.max() >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), dtype=np.int32)
    place[symbols] = np.arange(len(symbols))
    return symbols, place[ids], counts[symbols]


def encode(ids: np.ndarray) -> Segment:
    """Encode ids below 2 ** 28 distinct values; any number of them, none included."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    blocks, steps = _shape(len(ids))
    symbols, codes, counts = _histogram(ids)
    bits = _bits(len(symbols))
    total = 1 << int(bits)
    shares = 1 + counts * (total - len(symbols)) // max(len(ids), 1)
    if len(symbols):
        shares[shares.argmax()] += total - shares.sum()
    shares, below = shares.astype(np.uint64), running(shares)[:-1].astype(np.uint64)
    padded = np.full(blocks * steps * LANES, shares.argmax() if len(symbols) else 0, dtype=np.int32)
    padded[: len(ids)] = codes
    grid = _by_step(padded, blocks, steps)
    states = np.full(blocks * LANES, LOW, dtype=np.uint64)
    spilled = np.empty((steps, blocks * LANES), dtype=bool)
    words = np.empty((steps, blocks * LANES), dtype=np.uint32)
    room = np.uint64(63) - bits
    for step in range(steps - 1, -1, -1):
        code = grid[step]
        share = shares[code]
        over = (states >> room) >= share
        spilled[step] = over
        words[step] = states
        states >>= over * WORD
        whole = states // share
        states += whole * (np.uint64(total) - share) + below[code]
    spilled, words = (x.reshape(steps, blocks, LANES).swapaxes(0, 1) for x in (spilled, words))
    return Segment(
        len(ids),
        symbols.astype(np.uint32),
        shares.astype(np.uint32),
        states,
        spilled.sum(axis=(1, 2), dtype=np.uint32),
        words[spilled],
        _checksums(ids, steps * LANES),
    )


def decode(segment: Segment) -> np.ndarray:
    """The ids of a segment; an error if a block does not match its checksum."""
    if not segment.size:
        return np.zeros(0, dtype="<u4")
    blocks, steps = _shape(segment.size)
    bits = _bits(len(segment.symbols))
    shares = segment.frequencies.astype(np.uint64)
    below = running(segment.frequencies)[:-1].astype(np.uint64)
    slots = np.repeat(np.arange(len(shares), dtype=np.int32), segment.frequencies)
    low_bits = np.uint64((1 << int(bits)) - 1)
    states = segment.states.copy()
    words = np.append(segment.words, np.uint32(0))
    places = running(segment.word_counts)[:-1]
    out = np.empty((steps, blocks * LANES), dtype=np.int32)
    for step in range(steps):
        slot = states & low_bits
        code = out[step] = slots[slot.view(np.int64)]
        states >>= bits
        states *= shares[code]
        states += slot - below[code]
        short = np.flatnonzero(states < LOW)
        if len(short):  # lanes are in order of their blocks, and so are the words they take
            taken = np.bincount(short // LANES, minlength=blocks)
            at = np.arange(len(short)) + np.repeat(places - (np.cumsum(taken) - taken), taken)
            states[short] = (states[short] << WORD) | words[at]
            places += taken
    ids = segment.symbols[out.reshape(steps, blocks, LANES).swapaxes(0, 1).ravel()[: segment.size]].astype("<u4")
    if not np.array_equal(_checksums(ids, steps * LANES), segment.checksums):
        raise ValueError("a block of token ids does not match its checksum")
    return ids
