"""Words and shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

Tasks read text as UTF-8 bytes straight from Arrow buffers, a few megabytes at a time, so the
cost per byte is that of a handful of array operations and memory stays bounded however long
a batch is. A word is a run of bytes other than space and tab to carriage return, compared
with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

if TaskContext.get():
    # In a Python worker, which lives on beside an executor after its tasks. Arrow's own pool would
    # keep the memory of past batches; the system's gives it back.
    pa.set_memory_pool(pa.system_memory_pool())

PIECE_BYTES = 1 << 18  # its arrays of eight bytes per byte of text stay small beside an executor
BATCH_BYTES = 1 << 23
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation, for words compared without their punctuation.
SPACE_OR_MARK = SPACE.copy()
SPACE_OR_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_codes = np.random.default_rng(20210).integers(1, 1 << 63, 256, dtype=np.uint64)
_codes[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]
BYTE_CODES = _codes


def bounded_batches(table: DataFrame, *columns: str, size: int = BATCH_BYTES) -> DataFrame:
    """Columns of a table of long values, sent to Python in batches of bounded bytes.

    A batch of ten thousand long texts would not fit beside an executor's other work.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return table.select(*columns)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, end row, bytes, offsets."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE
               ) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word, a run of bytes outside ``gaps``; words never cross rows."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~gaps[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= edge[1:-1] | ~inside[:-1]
    end[:-1] &= edge[1:-1] | ~inside[1:]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for every row the index of its first word (plus the end)."""
    begin, end = word_spans(data, offsets, gaps)
    size = 1 << max(18, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin]), np.searchsorted(begin, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int = 5
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the first shingle of every row.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    row = np.repeat(np.arange(len(counts)), made)
    at = np.arange(starts[-1]) - starts[row] + first[row]
    out = np.zeros(len(at), np.uint64)
    short = counts[row] < length
    for k in range(length):
        value = padded[at + k]
        if short.any():
            value = np.where(short & (k >= counts[row]), np.uint64(0), value)
        out = out * np.uint64(BASE) + value
    return mix(out), starts


def distinct_sorted(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, with new row starts."""
    values = values.copy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    inner = starts[:-1][starts[:-1] < len(values)]
    keep[inner] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
