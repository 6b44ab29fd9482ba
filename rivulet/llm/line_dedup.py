"""Delete repeated runs of lines, found on a suffix order of line ids built by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import WORD_BYTES, TextChunk, byte_table, sparing, text_chunks
from rivulet.llm.site_quality import free_name
from rivulet.session import fresh_dir, only_result

LINE_BYTES = ~byte_table(b"\n")
DOCUMENT = ["doc_id", "text_key"]
BROADCAST_LINES = 2_000_000


def word_starts(chunk: TextChunk) -> np.ndarray:
    """One for each byte that begins a word."""
    flags = np.zeros(len(chunk.data), np.int64)
    flags[chunk.runs(WORD_BYTES)[0]] = 1
    return flags


def shortest_runs(words: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """Lines in the shortest run from each line on that has ``least`` words; 0 if its document has too few."""
    total = np.cumsum(words)
    last = np.searchsorted(total, total - words + least)
    inside = np.minimum(last, len(words) - 1)
    return np.where((last < len(words)) & (owner[inside] == owner), last - np.arange(len(words)) + 1, 0)


def keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text_key", F.xxhash64("text"))


def text_lines(documents: DataFrame, least_words: int) -> DataFrame:
    """One row per line with a word: its document and number, content hash, and shortest runs either way.

    A document is known by its id and the hash of its text, so repeated rows count once.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            for chunk in text_chunks(batch.column("text")):
                begins, ends = chunk.runs(LINE_BYTES)
                total = np.concatenate(([0], np.cumsum(word_starts(chunk))))
                words = total[ends] - total[begins]
                begins, ends, words = begins[words > 0], ends[words > 0], words[words > 0]
                owner = chunk.document_of(begins)
                rows = pa.array(owner + chunk.first)
                columns = [np.arange(len(owner)) - np.searchsorted(owner, owner),
                           chunk.hashes(begins, ends).view(np.int64), shortest_runs(words, owner, least_words),
                           shortest_runs(words[::-1], -owner[::-1], least_words)[::-1]]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).take(rows) for name in DOCUMENT), *(pa.array(c, pa.int64()) for c in columns)],
                    [*DOCUMENT, "line", "rank", "onward", "back"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return keyed(documents.select("doc_id", "text")).select(*DOCUMENT, "text").mapInArrow(
        cut, f"doc_id {kind}, text_key long, line long, rank long, onward long, back long")


def repeated_only(runs: DataFrame, name: str) -> DataFrame:
    """Keep the runs whose rank occurs again, and write them for the next round."""
    spark, folder = runs.sparkSession, fresh_dir(runs.sparkSession, name)
    again = runs.groupBy("rank").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("rank")
    runs.join(again, "rank", "left_semi").write.parquet(folder)
    return spark.read.parquet(folder)


def following(runs: DataFrame, distance: int | Column) -> DataFrame:
    """The runs, addressed from ``distance`` lines before them."""
    return runs.select(F.col("doc_id").alias("next_id"), F.col("text_key").alias("next_key"),
                       (F.col("line") - distance).alias("next_line"), F.col("rank").alias("next_rank"))


def at_same_line() -> Column:
    return (F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("text_key") == F.col("next_key"))
            & (F.col("line") == F.col("next_line")))


def later_copies(documents: DataFrame, least_words: int) -> DataFrame:
    """Runs of whole lines with at least ``least_words`` words that an earlier place has too.

    Runs of 2**k lines are ranked from those of half the length: a run's rank is
    that of its two halves, and runs that occur once leave before the next round.
    Any longer common prefix of two suffixes is spanned by two such runs.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "lines")
    text_lines(documents.where("text is not null"), least_words).dropDuplicates([*DOCUMENT, "line"]).write.parquet(folder)
    ranked = repeated_only(spark.read.parquet(folder), "repeated-lines")
    spans = ranked.select(*DOCUMENT, "line", F.col("onward").alias("length")).union(
        ranked.select(*DOCUMENT, F.col("line") - F.col("back") + 1, "back")).where("length > 0").distinct()
    longest = ranked.agg(F.max(F.greatest("onward", "back"))).head()[0] or 0
    found, size = [], 1
    while size <= longest:
        ends = following(ranked, 0)
        whole = spans.where(F.col("length").between(size, 2 * size - 1)).join(ends, at_same_line()).select(
            *DOCUMENT, "line", "length", F.col("next_rank").alias("rank"))
        tail = whole.withColumn("begin", F.col("line")).withColumn("line", F.col("line") + F.col("length") - size)
        found.append(tail.join(ends, at_same_line()).select(
            *DOCUMENT, F.col("begin").alias("line"), "length", F.xxhash64("length", "rank", "next_rank").alias("rank")))
        if 2 * size <= longest:
            ranked = repeated_only(ranked.select(*DOCUMENT, "line", "rank").join(following(ranked, size), at_same_line())
                                   .select(*DOCUMENT, "line", F.xxhash64("rank", "next_rank").alias("rank")), "doubled")
        size *= 2
    if not found:
        return spans.limit(0)
    runs = repeated_only(reduce(DataFrame.union, found), "common-runs")
    place = F.struct(*DOCUMENT, "line")
    first = runs.groupBy("rank").agg(F.min(place).alias("first"))
    return runs.join(first, "rank").where(place > F.col("first")).select(*DOCUMENT, "line", "length")


def without_repeated_lines(documents: DataFrame, least_words: int = 10, count: str | None = None) -> DataFrame:
    """The documents with later copies of repeated line runs deleted from ``text``.

    A line goes if it lies in a run of consecutive lines with at least
    ``least_words`` words that also begins at an earlier place; places are ordered
    by doc_id and line.  Lines without a word are not part of a run and stay.  The
    first copy stays whole.  Every row is returned, with an empty text if nothing is
    left; null texts stay null, and repeated rows are treated as one document.
    ``count`` names an extra column for the number of deleted lines.
    """
    lines = F.sequence("line", F.col("line") + F.col("length") - 1).cast("array<int>")
    gone = only_result(documents.sparkSession, "deletions", lambda: (
        later_copies(documents, least_words).groupBy(F.col("doc_id").alias("next_id"), F.col("text_key").alias("next_key"))
        .agg(F.array_distinct(F.flatten(F.collect_set(lines))).alias("gone"))))
    # A deletion takes few bytes, so that the texts are shuffled only if there are very many.
    if (gone.agg(F.sum(F.size("gone") + 10)).head()[0] or 0) <= BROADCAST_LINES:
        gone = F.broadcast(gone)

    @F.pandas_udf("text string, deleted long")
    def cut(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([delete_lines(text, lines) for text, lines in zip(texts, gone)], columns=["text", "deleted"])

    # Marked so that a filter on the result does not make Spark cut every text twice, in two Python workers at a time.
    cut = cut.asNondeterministic()
    name = free_name(documents.withColumn("gone", F.lit(0)), "cut")
    joined = documents.alias("d").join(gone.alias("r"), (F.col("d.doc_id").eqNullSafe(F.col("r.next_id")))
                                       & (F.xxhash64("d.text") == F.col("r.next_key")), "left")
    out = joined.select("d.*", cut(F.col("d.text"), F.col("r.gone")).alias(name))
    texts = [F.col(f"{name}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return out.select(*texts, *([F.col(f"{name}.deleted").alias(count)] if count else []))


def delete_lines(text: str | None, numbers: Sequence[int] | None) -> tuple[str | None, int]:
    """Drop the lines of the given numbers, counted over lines with a word, from a text."""
    if text is None or numbers is None:
        return text, 0
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
    gone = {filled[i] for i in numbers}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)
