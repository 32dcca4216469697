"""Vectorised word hashing over Arrow text columns, shared by the corpus operators.

Words are cut on a byte class (a text's bytes are its UTF-8), optionally with
ASCII letters lower-cased, and each word becomes one 64-bit hash: a polynomial
over its bytes, modulo 2**64, followed by a mixing step. Everything
runs on whole numpy arrays, a few megabytes of text at a time, so memory stays
bounded whatever a batch or a single text holds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one vectorised step handles: its arrays fit a processor cache.
STEP = 1 << 16
BASE = 0x9E3779B97F4A7C15
SPACES = tuple(range(0x09, 0x0E)) + (0x20,)
#: Separators between alphanumeric words: every ASCII byte that is neither a digit nor a letter.
PUNCTUATION = (*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE, and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


@functools.lru_cache(maxsize=8)
def _byte_values(separators: tuple[int, ...], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values[~inside] = 0
    return values, inside


@functools.lru_cache(maxsize=8)
def _codes(separators: tuple[int, ...], lower: bool) -> bytes:
    """A translation of bytes that leaves 0 for separators alone."""
    codes = np.arange(256, dtype=np.uint8)
    if lower:
        codes[65:91] = codes[97:123]
    codes[0] = separators[-1]
    codes[list(separators)] = 0
    return codes.tobytes()


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each text starts and ends; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def _cuts(inside: np.ndarray, first: np.ndarray, n: int) -> Iterator[tuple[int, int]]:
    """Spans of about STEP bytes that end between two words."""
    at = 0
    while at < n:
        to = min(n, at + STEP)
        while to < n:
            gaps = np.flatnonzero(~inside[to:to + STEP] | first[to:min(n, to + STEP)])
            if gaps.size:
                to += int(gaps[0])
                break
            to = min(n, to + STEP)
        yield at, to
        at = to


def word_hashes(data: np.ndarray, ends: np.ndarray, separators: tuple[int, ...] = SPACES,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words start and end among them."""
    codes = np.frombuffer(data.tobytes().translate(_codes(separators, lower)), np.uint8)
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    inside = codes != 0
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, to in _cuts(inside, first, len(data)):
        here = inside[at:to]
        before = np.concatenate(([False], here[:-1])) & ~first[at:to]
        begin = np.flatnonzero(here & ~before)
        after = np.concatenate((here[1:] & ~first[at + 1:to], [False]))
        end = np.flatnonzero(here & ~after)
        size = max(STEP + 1, to - at + 1)
        up, down = _powers(size if size == STEP + 1 else 1 << size.bit_length())
        total = np.concatenate(([np.uint64(0)], np.cumsum(codes[at:to] * up[:to - at], dtype=np.uint64)))
        hashes.append(mix((total[end + 1] - total[begin]) * down[begin]))
        starts.append(begin + at)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def shingle_hashes(words: np.ndarray, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a text, and where each text's runs start and end.

    A text of fewer words, but not none, gives its whole word sequence as one run.
    """
    counts = np.diff(ends)
    total = np.zeros(max(0, len(words) - k + 1), np.uint64)
    weights = mix(np.arange(11, 11 + k, dtype=np.uint64)) | np.uint64(1)
    for j in range(k if len(words) >= k else 0):
        total += words[j:len(words) - k + 1 + j] * weights[j]
    valid = np.zeros(len(words) + 1, np.int32)
    long = counts >= k
    np.add.at(valid, ends[:-1][long], 1)
    np.add.at(valid, ends[1:][long] - k + 1, -1)
    keep = np.cumsum(valid)[:len(total)] > 0
    short = np.flatnonzero((counts > 0) & ~long)
    sizes = np.where(long, counts - k + 1, (counts > 0).astype(np.int64))
    out_ends = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(out_ends[-1], np.uint64)
    place = np.ones(len(out), bool)
    place[out_ends[short]] = False
    out[place] = total[keep]
    for i in short:
        run = words[ends[i]:ends[i + 1]]
        out[out_ends[i]] = (run * weights[:len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
    return mix(out), out_ends


def pieces(batch: pa.RecordBatch, column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Runs of a batch's rows that hold at most ``limit`` bytes of text, or a single row."""
    _, ends = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
