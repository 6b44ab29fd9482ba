"""From raw documents to training windows: five stages, each on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.batches import small_batches
from rivulet.llm.decontaminate import without_contaminated
from rivulet.llm.line_dedup import without_repeated_lines
from rivulet.llm.near_copies import one_of_each_group
from rivulet.llm.packing import packed
from rivulet.llm.queries import tokenizer_file
from rivulet.llm.site_quality import accepted
from rivulet.session import fresh_dir, stored
from rivulet.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return accepted(docs, read_table(spark, sf_dir, "labels"), "source", "lang")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs; a document of which nothing is left goes."""
    left = without_repeated_lines(docs, count="deleted_lines")
    return (left.where((F.col("deleted_lines") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 % of their five-word shingles in common."""
    return one_of_each_group(docs, shingle_words=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the token ids of what is left into training windows, in small batches however the result is read."""
    with small_batches(spark):
        return stored(packed(docs, tokenizer_file()), "windows")


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-copy join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
