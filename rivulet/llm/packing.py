"""Pack tokenized documents into training windows of equal capacity with little padding."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rivulet.llm.batches import sparing, text_chunks
from rivulet.llm.tokenizing import TEXT_BYTES, TextEncoder

GROUP_PIECES = 1024
PIECES = ("doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def differencing(sizes: np.ndarray, ways: int) -> tuple[np.ndarray, int]:
    """Split sizes into ``ways`` sets of near-equal sums; returns each item's set and the largest sum.

    Each item begins as a partition with all other sets empty.  The two partitions
    with the widest spread are merged again and again, the fullest set of one with
    the emptiest of the other, so their imbalances cancel.
    """
    joined = np.arange(len(sizes))
    heap = []
    for item, size in enumerate(sizes):
        sums, members = np.zeros(ways, np.int64), np.full(ways, -1)
        sums[-1], members[-1] = size, item
        heap.append((-int(size) if ways > 1 else 0, item, sums, members))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, sums, members = heapq.heappop(heap)
        _, _, others, guests = heapq.heappop(heap)
        others, guests = others[::-1], guests[::-1]
        both = (members >= 0) & (guests >= 0)
        joined[guests[both]] = members[both]
        sums, members = sums + others, np.where(members >= 0, members, guests)
        order = np.argsort(sums, kind="stable")
        sums, members = sums[order], members[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), first, sums, members))
    while not np.array_equal(joined, joined[joined]):
        joined = joined[joined]
    _, _, sums, members = heap[0]
    place = np.zeros(len(sizes), np.int64)
    place[members[members >= 0]] = np.flatnonzero(members >= 0)
    return place[joined], int(sums[-1])


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size; one more window is tried whenever the fullest exceeds ``capacity``."""
    ways = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, fullest = differencing(sizes, ways)
        if fullest <= capacity:
            return window
        ways += 1


def packed(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
           with_ids: bool = True) -> DataFrame:
    """Lay all token ids of all documents into windows of at most ``capacity`` ids.

    Returns one row per piece: its document, ``start`` (the document's ids before
    it), ``length``, the CRC-32 of its ids as little-endian 32-bit numbers, the
    document's token count with the closing ``end_id``, the window
    (``sequence_id``) and the ``offset`` there, and the ids themselves unless
    ``with_ids`` is false.

    A document longer than a window fills whole windows first; the rests of about a
    thousand documents at a time are balanced over their windows by differencing.
    Windows never mix input partitions, so nothing is shuffled and a lost task
    repeats its own windows exactly.  Null and empty texts consist of the end id
    alone; repeated rows are packed each on their own.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, end_id)
        sequence = TaskContext.get().partitionId() << 36
        rests: list[tuple] = []
        pieces: list[tuple] = []

        def lay(document: object, start: int, ids: np.ndarray, total: int, window: int, offset: int) -> None:
            whole = ids.astype("<u4").tobytes()
            pieces.append((document, start, len(ids), zlib.crc32(whole), total, window, offset,
                           whole if with_ids else None))

        def settle() -> None:
            nonlocal sequence
            if not rests:
                return
            window = balanced_windows(np.array([len(rest[2]) for rest in rests]), capacity)
            filled = np.zeros(int(window.max()) + 1, np.int64)
            for rest, to in zip(rests, window):
                lay(*rest, sequence + int(to), int(filled[to]))
                filled[to] += len(rest[2])
            sequence += len(filled)
            rests.clear()

        def release() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*pieces), kinds)], names)
            pieces.clear()
            return out

        names = [part.split()[0] for part in PIECES.split(", ")]
        for batch in sparing(batches):
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 6, pa.binary()]
            texts, documents = batch.column("text"), batch.column("doc_id").to_pylist()
            for chunk in text_chunks(texts, limit=TEXT_BYTES):
                first, last = chunk.first, chunk.first + len(chunk)
                for document, found in zip(documents[first:last], encoder.encode(texts.slice(first, len(chunk)))):
                    ids = np.frombuffer(found, encoder.kind)
                    whole = len(ids) // capacity * capacity
                    for start in range(0, whole, capacity):
                        lay(document, start, ids[start:start + capacity], len(ids), sequence, 0)
                        sequence += 1
                    if whole < len(ids):
                        rests.append((document, whole, ids[whole:], len(ids)))
                    if len(rests) == GROUP_PIECES:
                        settle()
                if len(pieces) > GROUP_PIECES:
                    yield release()
        settle()
        if pieces:
            yield release()

    kind = documents.schema["doc_id"].dataType.simpleString()
    out = documents.select("doc_id", "text").mapInArrow(pack, PIECES.format(kind=kind))
    return out if with_ids else out.drop("ids")
