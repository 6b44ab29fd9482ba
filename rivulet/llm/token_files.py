"""Token-id files: all ids of a corpus in document order, entropy-coded in independent blocks.

A folder holds two Parquet tables.  ``frequencies`` is the frequency table that all
blocks share.  ``documents`` has one row per document: its id, the range of ids it was
sorted into (``part``), its token count, the coded ``words``, and a 40-byte checkpoint
for each block of BLOCK ids: the number of its words, the CRC-32 of its ids and the four
states from which reading can begin there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.batches import text_chunks
from rivulet.llm.range_coding import LANES, FrequencyTable, decode, encode
from rivulet.llm.tokenizing import TEXT_BYTES, TextEncoder
from rivulet.session import fresh_dir

BLOCK = 2048
BATCH_IDS = 2_000_000
CHECKPOINT = np.dtype([("words", "<u4"), ("crc32", "<u4"), ("states", "<u8", (LANES,))])


def slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows with about BATCH_IDS ids each."""
    first, total = 0, np.cumsum(sizes)
    while first < len(sizes):
        base = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, base + BATCH_IDS, side="right")))
        yield first, last
        first = last


def block_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of blocks of each document and the length of every block."""
    blocks = -(-sizes // BLOCK)
    lengths = np.full(int(blocks.sum()), BLOCK)
    ends = np.cumsum(blocks)[blocks > 0] - 1
    lengths[ends] = (sizes - (blocks - 1) * BLOCK)[blocks > 0]
    return blocks, lengths


def tokenized(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 16- or 32-bit numbers) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file, end_id)
        for batch in batches:
            for chunk in text_chunks(batch.column("text"), limit=TEXT_BYTES):
                part = batch.slice(chunk.first, len(chunk))
                found = encoder.encode(part.column("text"))
                sizes = [len(ids) // encoder.kind.itemsize for ids in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token counts and all ids of a batch of tokenized documents."""
    sizes = batch.column("n_tokens").to_numpy()
    data = b"".join(batch.column("ids").to_pylist())
    return sizes, np.frombuffer(data, f"<u{len(data) // max(int(sizes.sum()), 1) or 2}")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(ids_of(batch)[1], minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    return tokens.select("n_tokens", "ids").mapInArrow(count, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count"))


def table_of(frequencies: DataFrame) -> FrequencyTable:
    """The shared table; it has a row for each vocabulary entry that occurs, so it fits the driver."""
    rows = frequencies.toArrow().sort_by("id")
    return FrequencyTable(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Tokenize every whole text, close it with ``end_id`` and write the ids to ``folder``.

    Null texts count as empty and consist of the end id alone; rows with a null id
    come first; repeated rows are written each.
    """
    spark = documents.sparkSession
    staged = fresh_dir(spark, "tokens")
    (tokenized(documents, tokenizer_file, end_id).write.option("compression", "zstd").parquet(staged))
    tokens = spark.read.parquet(staged)
    id_counts(tokens).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(table_of(spark.read.parquet(f"{folder}/frequencies")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).head()[0]
    bounds = F.array(*[F.lit(value) for value in sorted(set(bounds or []))]).cast("array<long>")
    part = F.coalesce(F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id"))), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("n_tokens").to_numpy()):
                rows = batch.slice(first, last - first)
                sizes, ids = ids_of(rows)
                blocks, lengths = block_lengths(sizes)
                words, counts, states = encode(ids, lengths, table.value)
                marks = np.zeros(len(lengths), CHECKPOINT)
                marks["words"], marks["states"] = counts, states
                plain, ends = ids.astype("<u4"), np.cumsum(lengths)
                marks["crc32"] = [zlib.crc32(plain[end - length:end]) for end, length in zip(ends, lengths)]
                held = np.concatenate(([0], np.cumsum(counts)))
                last_block = np.concatenate(([0], np.cumsum(blocks)))
                spans = list(zip(last_block[:-1], last_block[1:]))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("part"), rows.column("n_tokens"),
                    pa.array([marks[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([words[held[a]:held[b]].astype("<u4").tobytes() for a, b in spans], pa.binary())],
                    ["doc_id", "part", "n_tokens", "checkpoints", "words"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    (tokens.withColumn("part", part)
     .repartitionByRange(parts, "part").sortWithinPartitions("part", "doc_id", "n_tokens", "ids")
     .mapInArrow(run, f"doc_id {kind}, part int, n_tokens long, checkpoints binary, words binary")
     .write.parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a folder: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids.

    The CRC-32 is taken over all ids of a document as little-endian 32-bit numbers.
    A block whose ids don't match its checksum raises an error.
    """
    table = spark.sparkContext.broadcast(table_of(spark.read.parquet(f"{folder}/frequencies")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("n_tokens").to_numpy()):
                rows = batch.slice(first, last - first)
                sizes = rows.column("n_tokens").to_numpy()
                _, lengths = block_lengths(sizes)
                marks = np.frombuffer(b"".join(rows.column("checkpoints").to_pylist()), CHECKPOINT)
                words = np.frombuffer(b"".join(rows.column("words").to_pylist()), "<u4")
                ids = decode(words, marks["words"].astype(np.int64), marks["states"], lengths,
                             table.value).astype("<u4")
                ends = np.cumsum(lengths)
                found = [zlib.crc32(ids[end - length:end]) for end, length in zip(ends, lengths)]
                if not np.array_equal(found, marks["crc32"]):
                    raise ValueError("a block of token ids does not match its checksum")
                ends = np.cumsum(sizes)
                whole = [ids[end - size:end] for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("part"), rows.column("n_tokens"),
                    pa.array([zlib.crc32(one) for one in whole], pa.int64()),
                    pa.array([one.tobytes() if with_ids else None for one in whole], pa.binary())],
                    ["doc_id", "part", "n_tokens", "ids_crc32", "ids"])

    rows = spark.read.parquet(f"{folder}/documents")
    kind = rows.schema["doc_id"].dataType.simpleString()
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = totals.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    order = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    decoded = rows.mapInArrow(run, f"doc_id {kind}, part int, n_tokens long, ids_crc32 long, ids binary")
    out = (decoded if with_ids else decoded.drop("ids")).withColumn(
        "inside", F.sum("n_tokens").over(order) - F.col("n_tokens")).join(F.broadcast(before), "part")
    return out.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32",
                      *(["ids"] if with_ids else []))
