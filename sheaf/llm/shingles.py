"""Hashed word shingles of whole texts, computed on the bytes of a column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one go.
CHUNK_BYTES = 1 << 20

_U = np.uint64
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, _U) * _U(2) + _U(1)
_EXACT = _BYTE.copy()
for _upper in range(65, 91):  # A-Z count as a-z
    _BYTE[_upper] = _BYTE[_upper + 32]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS = np.full(0, 1, _U), np.full(0, 1, _U)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2**64."""
    global _POWERS
    if len(_POWERS[0]) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        made = []
        for base in (_BASE, inverse):
            steps = np.full(max(size, CHUNK_BYTES + 1), base, _U)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=_U))
        _POWERS = tuple(made)
    return _POWERS[0][:size], _POWERS[1][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together and each text's start and end; NULL is empty."""
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(
        pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about CHUNK_BYTES of ``column`` each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > CHUNK_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def byte_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring bytes, letters told apart by case."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_EXACT[data] * up[:-1], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[:len(data) - width + 1]) if len(data) >= width else (
        np.zeros(0, _U))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``width`` neighbouring words, sorted.

    Words are runs of bytes other than white space (U+0020, U+0009 to U+000D), with A-Z as a-z.
    A text of fewer words is one shingle; one without words has none.
    """
    data, bounds = text_bytes(texts)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.r_[False, word]
    starts = np.flatnonzero(word & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(before[1:] & (~np.r_[word[1:], False] | edge[1:])) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * up[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    first = np.searchsorted(starts, bounds)
    padded = np.r_[hashes, np.zeros(width, _U)]
    windows = np.zeros(len(hashes), _U)
    for k in range(width):
        windows = windows * _U(_BASE) + padded[k:k + len(hashes)]
    windows = mixed(windows)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(windows[a:b - width + 1])
            found.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif b > a:
            total = np.array([b - a], _U)
            for value in hashes[a:b]:
                total = mixed(total * _U(_BASE) + value)
            found.append(total)
        else:
            found.append(np.zeros(0, _U))
    return found
