"""Whole-batch text arithmetic for Arrow steps: words, lines and 64-bit hashes with numpy.

A batch of texts is handled as one byte array with document offsets, so a task
never loops over words in Python.  Hashes are polynomial modulo 2**64 over
random byte values; equal byte strings always get equal hashes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rivulet.session import settings

CHUNK_BYTES = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACES = b" \t\n\x0b\x0c\r"


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """While it lasts, tables are written with Arrow batches of at most ``size``, so that wide rows don't fill an executor."""
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": size}):
        yield


def sparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; after each, memory that is free again goes back to the system.

    Spark keeps its Python workers for later steps, and what one step has freed would
    otherwise stay with them while other steps need the executor's memory.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


WORD_BYTES = ~byte_table(SPACES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@dataclass
class TextChunk:
    """Consecutive documents of one batch: their joined bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """The sum of a per-byte array within each document."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each maximal run of bytes in ``member``; runs end with their document."""
        inside = np.concatenate((member[self.data], [False]))
        before = np.concatenate(([False], inside[:-1]))
        cuts = self.offsets
        broken = before.copy()
        broken[cuts] = False
        begins = np.flatnonzero(inside & ~broken)
        ends = np.flatnonzero(before & ~(inside & broken))
        return begins, ends

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        """The index, within the chunk, of the document that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        return PrefixHashes(self.data, values).ranges(begins, ends)


class PrefixHashes:
    """Prefix sums from which the hash of any byte range follows in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        powers = np.full(len(data) + 1, MULTIPLIER)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:-1], out=self.sums[1:])
        self.back = np.full(len(data) + 1, INVERSE)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def ranges(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[begins]) * self.back[begins]
        return mix(raw + (ends - begins).astype(np.uint64) * BYTE_VALUES[7])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def text_chunks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                limit: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a text or binary column into runs of whole documents of about ``limit`` bytes.

    Null counts as empty; a document longer than ``limit`` forms a chunk alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first]:offsets[last]]
        yield TextChunk(first, lower_ascii(part) if lower else part, offsets[first:last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` consecutive items with one owner, and where each run begins."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * MULTIPLIER + hashes[shift:shift + count]
    begins = np.flatnonzero(owner[:count] == owner[size - 1:])
    return mix(total[begins]), begins


def repeated(values: np.ndarray) -> np.ndarray:
    """True for each value that occurs more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[place] == values


def covered(begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """True for each of ``length`` positions that lies in any of the given ranges."""
    change = np.bincount(begins, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change)[:length] > 0
