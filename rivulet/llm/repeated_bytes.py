"""Remove every byte that lies in a long string which also begins elsewhere in the corpus.

A full suffix order of all positions is not needed to find equal strings of one length.
Each string of LENGTH bytes is filed under its smallest q-gram, so neighbouring strings
share one entry, and equal strings are always in one bucket.  Buckets are refined
with identifiers of ever longer context: buckets with one entry are dropped, entries
whose whole context repeats are settled at once, and only the entries at the ends of
repeated passages are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.batches import PrefixHashes, TextChunk, repeated, text_chunks
from rivulet.llm.near_copies import stored

LENGTH = 200
GRAM = 32
LARGEST_BUCKET = 4096
BROADCAST_ROWS = 100_000


def smallest_grams(chunk: TextChunk, grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins of all strings of ``length`` bytes inside one document, and where each has its smallest gram."""
    bits = np.uint64(len(grams).bit_length())
    place = np.arange(len(grams), dtype=np.uint64)
    lowest, size, wanted = (grams >> bits << bits) | place, 1, length - GRAM + 1
    while size * 2 <= wanted:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if wanted > size:
        lowest = np.minimum(lowest[:size - wanted], lowest[wanted - size:])
    begins = np.arange(len(lowest))
    begins = begins[chunk.document_of(begins) == chunk.document_of(begins + length - 1)]
    return begins, (lowest[begins] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def bucket_entries(documents: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring strings with one smallest gram: the text, first begin, count, gram and context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                if len(chunk.data) < length:
                    continue
                hashes, places = PrefixHashes(chunk.data), np.arange(len(chunk.data) - GRAM + 1)
                grams = hashes.ranges(places, places + GRAM)
                begins, lowest = smallest_grams(chunk, grams, length)
                if not len(begins):
                    continue
                fresh = np.flatnonzero(np.diff(lowest, prepend=-1) | (np.diff(begins, prepend=-2) != 1))
                count = np.diff(np.append(fresh, len(begins)))
                first, at = begins[fresh], lowest[fresh]
                context = hashes.ranges(first, first + count + length - 1) + (at - first).astype(np.uint64)
                owner = chunk.document_of(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(owner + chunk.first)), pa.array(first - chunk.offsets[owner]),
                     pa.array(count), pa.array(grams[at].view(np.int64)), pa.array(context.view(np.int64))],
                    ["row", "first", "count", "bucket", "context"])

    return keyed(documents).mapInArrow(run, "row long, first long, count long, bucket long, context long")


def keyed(documents: DataFrame) -> DataFrame:
    """Texts with a key; rows with the same id and text have the same key and the same result."""
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), "text")


def for_texts(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """Join per-text arrays to the texts, without moving the texts if there are few arrays."""
    if parts.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)
    return keyed(documents).join(parts, "row")


def open_contexts(entries: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """The bytes around entries whose context is unlike any other in their bucket, and of one entry for each other."""
    entry = F.struct("row", "first", "count")
    contexts = stored(entries.groupBy("bucket", "context").agg(F.count(F.lit(1)).alias("held"), F.min(entry).alias("entry")), "contexts")
    buckets = (contexts.groupBy("bucket").agg(F.min("held").alias("least"), F.count(F.lit(1)).alias("size"))
               .where("least = 1 and size > 1").select("bucket", "size"))
    wanted = (contexts.join(buckets, "bucket").groupBy("entry.row")
              .agg(F.collect_list(F.struct("entry.first", "entry.count", "bucket", "size")).alias("parts")))
    part = F.col("part")
    return (for_texts(stored(wanted, "wanted"), documents).dropDuplicates(["row"])
            .select("row", F.encode("text", "utf-8").alias("data"), F.explode("parts").alias("part"))
            .select("row", part["first"].alias("first"), part["bucket"].alias("bucket"), part["size"].alias("size"),
                    F.substring("data", part["first"] + 1, part["count"] + length - 1).alias("data")))


def compare_strings(contexts: DataFrame, length: int) -> DataFrame:
    """Begins of repeated strings among the contexts of each bucket: row, begin, end of the covered bytes.

    A bucket too large for one task is dealt over several; what stays single in each
    part is then counted over all of them.
    """
    parts = F.ceil(F.col("size") / LARGEST_BUCKET)
    dealt = contexts.withColumn("part", F.pmod(F.xxhash64("row", "first"), parts)).repartition("bucket", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            rows = batch.to_pandas()
            keys = list(zip(rows["bucket"], rows["part"]))
            for key, row in zip(keys, rows.itertuples(index=False)):
                if key != last and len(held) > LARGEST_BUCKET:
                    yield settle(held)
                    held = []
                held.append(row)
                last = key
        if held:
            yield settle(held)

    def settle(held: list) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(row.data for row in held), np.uint8)
        sizes = np.array([len(row.data) for row in held])
        count = sizes - length + 1
        owner = np.repeat(np.arange(len(held)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        begins = inside + np.repeat(np.cumsum(sizes) - sizes, count)
        strings = PrefixHashes(data).ranges(begins, begins + length)
        twice = repeated(strings)
        split = np.array([row.size > LARGEST_BUCKET for row in held])[owner]
        keep = np.flatnonzero(twice | split)
        fresh = np.flatnonzero(split[keep] | (np.diff(keep, prepend=-2) != 1) | (np.diff(owner[keep], prepend=-1) != 0))
        run = np.diff(np.append(fresh, len(keep)))
        keep = keep[fresh]
        rows, first = (np.array([getattr(row, name) for row in held])[owner[keep]] for name in ("row", "first"))
        first = first + inside[keep]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(first), pa.array(first + run + length - 1),
             pa.array(strings[keep].view(np.int64), mask=~split[keep]), pa.array(twice[keep])],
            ["row", "begin", "end", "string", "settled"])

    found = stored(dealt.sortWithinPartitions("bucket", "part").mapInArrow(
        compare, "row long, begin long, end long, string long, settled boolean"), "compared")
    unsettled = found.where("string is not null")
    again = unsettled.groupBy("string").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("string")
    return found.where("settled").select("row", "begin", "end").union(
        unsettled.where("not settled").join(again, "string", "left_semi").select("row", "begin", "end"))


def repeated_ranges(documents: DataFrame, length: int) -> DataFrame:
    """For each text with repeated strings, the separate byte ranges that they cover."""
    entries = stored(bucket_entries(documents, length), "entries")
    again = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("bucket")
    entries = stored(entries.join(again, "bucket", "left_semi"), "shared-buckets")
    whole = entries.groupBy("context").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("context")
    settled = entries.join(whole, "context", "left_semi").select(
        "row", F.col("first").alias("begin"), (F.col("first") + F.col("count") + length - 1).alias("end"))
    ranges = settled.union(compare_strings(open_contexts(entries, documents, length), length)).distinct()
    order = Window.partitionBy("row").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("begin") <= before, 0).otherwise(1)
    return stored(ranges.withColumn("apart", apart).withColumn("span", F.sum("apart").over(order))
                  .groupBy("row", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
                  .groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "ranges")


def without_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: what is left once all repeated strings of ``length`` bytes are cut out.

    Texts are taken as UTF-8 bytes, null as empty.  A byte goes if any string of
    ``length`` bytes that covers it also begins at another position, in the same or
    another document; all copies go, and strings are judged on the input.  Returns
    doc_id, n_bytes, n_removed, n_spans (separate removed runs) and kept (bytes).
    Texts shorter than ``length`` stay whole; repeated rows count as copies.
    """
    ranges = repeated_ranges(documents, length)
    if ranges.count() <= BROADCAST_ROWS:
        ranges = F.broadcast(ranges)

    @F.pandas_udf("binary")
    def cut(data: pd.Series, ranges: pd.Series) -> pd.Series:
        def keep(text: bytes, found: list | None) -> bytes:
            if found is None:
                return text
            found = sorted((one["begin"], one["end"]) for one in found)
            return b"".join(text[a:b] for a, b in zip([0, *(end for _, end in found)], [*(begin for begin, _ in found), len(text)]))

        return pd.Series([keep(text, found) for text, found in zip(data, ranges)], dtype=object)

    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return (documents.select("doc_id", data.alias("data"), F.xxhash64("doc_id", "text").alias("row")).join(ranges, "row", "left")
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"),
                    F.greatest(F.size("ranges"), F.lit(0)).cast("long").alias("n_spans"), cut("data", "ranges").alias("kept"))
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", "kept"))
