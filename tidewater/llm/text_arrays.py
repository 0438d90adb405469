"""Vectorised work on the UTF-8 bytes of many texts at once.

An Arrow string column already is one byte buffer with offsets; the functions
here find and hash words in that buffer with numpy, without a Python object per
text or word.  Memory follows the chunk size, or one text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` made these of."""
    z = values ^ (values >> np.uint64(31)) ^ (values >> np.uint64(62))
    z = z * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    z = z ^ (z >> np.uint64(27)) ^ (z >> np.uint64(54))
    z = z * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return (z ^ (z >> np.uint64(30)) ^ (z >> np.uint64(60))) - np.uint64(0x9E3779B97F4A7C15)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(size, CHUNK_BYTES + 1), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into pieces of about CHUNK_BYTES of text, at least one row each."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and row offsets into them; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type)
                                  or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data_buffer is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    hashes: np.ndarray   # one 64-bit hash per word
    starts: np.ndarray   # byte where the word starts
    ends: np.ndarray     # byte after its end
    rows: np.ndarray     # words of text i are rows[i]:rows[i + 1]


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
               fold: np.ndarray) -> Words:
    """Find the maximal runs of word bytes in every text and hash them after folding.

    ``is_word`` and ``fold`` are 256-entry byte tables.  The hash is a
    polynomial of the word's bytes, so it does not depend on where it stands.
    """
    size = len(data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = is_word[data]
    before = np.zeros(size + 1, bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < size]
    first = inside & ~before
    first[cuts] = inside[cuts]
    last = before & ~inside
    last[cuts] = before[cuts]
    if size and before[size]:
        last[size] = True
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last)
    up, down = _power_table(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold][data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive bytes."""
    size = len(data)
    if size < width:
        return np.empty(0, np.uint64)
    up, down = _power_table(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:size], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[:size - width + 1])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    grams = hashes[:count].copy()
    for step in range(1, width):
        grams *= _BASE
        grams += hashes[step:step + count]
    return mix(grams)


def second_of_pairs(pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The second hash of each pair that ``gram_hashes`` made, from the first."""
    return unmix(pairs) - first * _BASE


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by doubling."""
    done, lowest = 1, values
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    return lowest


def winnowed(grams: np.ndarray, span: int) -> np.ndarray:
    """Mark the grams that are the smallest of some ``span`` consecutive ones."""
    if len(grams) < span:
        return np.zeros(len(grams), bool)
    lowest = np.zeros(len(grams) + span - 1, np.uint64)
    lowest[span - 1:len(grams)] = window_minimum(grams, span)
    return ~window_minimum(~lowest, span) == grams


def as_longs(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a signed Arrow column."""
    return pa.array(values.view(np.int64))


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of 64-bit values as an Arrow list column."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
