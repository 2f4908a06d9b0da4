"""Hashes of the words of whole texts, for use inside tasks.

A word is a run of bytes other than the space and the characters tab to carriage return,
which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_space = re.compile(rb"[\x20\x09-\x0D]").search
#: A longer text is hashed in parts of about this many bytes.
_PART = 1 << 16


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, for results that are as large as the texts or larger."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Scale:
    """Powers of an odd number and of its inverse modulo 2^64, as many as were needed yet."""

    base = 0x5851F42D4C957F2D
    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, count: int) -> None:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(cls.base, 2 * count), _powers(pow(cls.base, -1, 1 << 64), 2 * count)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order, in a few passes over its bytes."""
    if len(text) > _PART and (cut := _space(text, _PART)):
        parts, at = [], 0
        while cut:
            parts.append(word_hashes(text[at : cut.start()]))
            at = cut.end()
            cut = _space(text, at + _PART)
        return np.concatenate((*parts, word_hashes(text[at:])))
    data = np.frombuffer(text, np.uint8)
    _Scale.reach(len(data) + 1)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _Scale.up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _Scale.down[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits, one to one."""
    values = (values ^ (values >> _HALF)) * _FINAL
    values = (values ^ (values >> _HALF)) * _FINAL
    return values ^ (values >> _HALF)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, from the words' hashes.

    A window's hash combines the hashes of its two halves, so the work grows with the
    logarithm of the window, and the order of words counts.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    done, result, power, span = 0, None, words, 1
    count = len(words) - length + 1
    while done < length:
        if length & span:
            part = power[done : done + count]
            result = part if result is None else mixed(result * _MULTIPLIER + part)
            done += span
        if done < length:
            power = mixed(power[:-span] * _MULTIPLIER + power[span:])
            span *= 2
    return result
