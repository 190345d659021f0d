"""Hashing the words of a text with numpy, for operators that compare word sequences.

A word's hash depends only on its bytes.  Hashes of word sequences are sums of word hashes
times powers of an odd number, modulo 2**64, so those of all windows of a text come from one
running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, _SEGMENT + 1)
_BACKWARD = _powers(np.uint64(pow(int(_BASE), -1, 2**64)), _SEGMENT + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _segments(data: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of at most a megabyte, cut between words (a longer word is cut inside)."""
    start = 0
    while start < len(data):
        end = min(start + _SEGMENT, len(data))
        if end < len(data) and (cuts := np.flatnonzero(gaps[start:end])).size:
            end = start + int(cuts[-1]) + 1
        yield data[start:end], gaps[start:end]
        start = end


def word_hashes(text: bytes, gaps: np.ndarray = WHITE_SPACE, codes: np.ndarray = _CODES) -> np.ndarray:
    """One 64-bit hash for each word of ``text``.

    ``gaps`` says which byte values stand between words, ``codes`` gives each byte's number
    (equal numbers make bytes equal, as for both cases of a letter).  Memory stays bounded by
    a megabyte of text at a time, beside the result.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    found = []
    # A word longer than a segment: its sum so far and its length.
    held, length = np.zeros(1, np.uint64), 0
    for part, gap in _segments(data, gaps[data]):
        edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[part] * _FORWARD[: len(part)], dtype=np.uint64)])
        own = (sums[ends] - sums[starts]) * _BACKWARD[starts]
        if not gap.any():
            held, length = held + own * _power(length), length + len(part)
            continue
        if length and gap[0]:
            found.append(held)
        elif length:
            own[:1] = held + own[:1] * _power(length)
        held, length = np.zeros(1, np.uint64), 0
        found.append(own)
    if length:
        found.append(held)
    return mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def lower_case_codes() -> np.ndarray:
    codes = _CODES.copy()
    codes[65:91] = codes[97:123]
    return codes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words (none if there are fewer)."""
    count = len(hashes) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    if length <= 8:
        for k in range(length):
            total = total * _BASE + hashes[k : k + count]
        return mixed(total)
    # Horner's rule would take a step for each word of the window; doubling takes a few.
    block, size, done = hashes, 1, 0
    while True:
        if length & size:
            total = total * _power(size) + block[done : done + count]
            done += size
        if done == length:
            return mixed(total)
        block = block[:-size] * _power(size) + block[size:]
        size *= 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), exponent, 2**64))
