"""Vectorised words of whole Arrow text columns.

Texts are never turned into Python strings: the UTF-8 bytes of a record batch are
scanned with numpy, which finds word boundaries and gives each word a 64-bit hash.
A batch is cut into runs of documents of a few hundred kilobytes, so the working arrays stay
small; a single text longer than that forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: One for every byte of a word, zero for the others. Words separated by ASCII white space:
NOT_SPACE = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))
#: Words made of ASCII letters, digits and everything beyond ASCII:
ALPHANUMERIC = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))


class Run(NamedTuple):
    """Consecutive texts of a batch: their first row, bytes, and bounds within the bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a run: first word of each text (one more at the end), byte bounds and hashes."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    size = 1 << max(4, int(n - 1).bit_length())
    return _powers_of_two_length(size, base)[:n]


@cache
def _powers_of_two_length(size: int, base: int) -> np.ndarray:
    out = np.ones(size, dtype=np.uint64)
    done = 1
    while done < size:
        out[done:2 * done] = out[:done] * np.uint64(pow(base, done, 1 << 64))
        done *= 2
    return out


def text_runs(column: pa.Array | pa.ChunkedArray, limit: int = RUN_BYTES) -> Iterator[Run]:
    """The texts of a string column in runs of about ``limit`` bytes; a null is an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if len(chunk) == 0:
            continue
        if chunk.null_count:
            chunk = chunk.fill_null("")
        wide = pa.types.is_large_string(chunk.type)
        _, bounds, data = chunk.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64 if wide else np.int32)
        bounds = bounds[chunk.offset:chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
            yield Run(row + i, data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
            i = j
        row += len(chunk)


def find_words(run: Run, word_bytes: bytes, lower: bool = True) -> Words:
    """Words (longest runs of ``word_bytes``) of each text, with a hash of their bytes."""
    data, bounds = run.data, run.bounds
    inside = np.frombuffer(data.tobytes().translate(word_bytes), dtype=bool)
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[bounds] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[bounds] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(np.searchsorted(start, bounds), start, end, hash_spans(data, start, end, lower))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Polynomial hash of each word (the bytes from ``start`` to ``end``) from one running sum; pieces keep that sum's arrays small."""
    out = np.zeros(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + RUN_BYTES, side="right")))
        low = start[i]
        piece = data[low:end[j - 1]]
        if lower:
            piece = np.frombuffer(piece.tobytes().translate(_TO_LOWER), dtype=np.uint8)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(piece * _powers(len(piece), _BASE), out=total[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((total[e] - total[s]) * _powers(len(piece), _BASE_INVERSE)[s])
        i = j
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, text after text, and the texts' bounds in them.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    weights = _powers(size + 1, 0xD6E8FEB86659FD93)
    h = words.hash
    counts = np.diff(words.first)
    padded = np.append(h, np.zeros(size, dtype=np.uint64))
    rolled = np.zeros(len(h), dtype=np.uint64)
    for k in range(size):
        rolled += padded[k:k + len(h)] * weights[k]
    whole = np.arange(len(h)) <= np.repeat(words.first[1:] - size, counts)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[text], words.first[text + 1]
        terms = np.append(h[a:b], np.uint64(b - a)) * np.append(weights[:b - a], weights[size])
        rolled[a] = terms.sum()
        whole[a] = True
    kept = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    return mix(rolled[whole]), np.append(0, np.cumsum(kept))
