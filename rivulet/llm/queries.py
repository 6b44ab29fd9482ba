"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (centroid_clusters, decontaminate, line_dedup, near_copies, packing, quality_rules, repeated_bytes,
                         sharding, site_quality, token_alignment, token_counts, token_files, vector_copies)
from rivulet.session import fresh_dir
from rivulet.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer used by the jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.token_counts(read_table(spark, sf_dir, "documents"), tokenizer_file())


def write_and_read_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to coded files and report each document as read back from them."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file(), folder)
    return token_files.read_token_files(spark, folder, with_ids=False)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents over 24 shards by their id."""
    return sharding.shard_rows(read_table(spark, sf_dir, "documents"), 24)


def judge_text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics, base rules and classifier verdict of each document."""
    return quality_rules.quality_verdicts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 4096 ids."""
    return packing.packed(read_table(spark, sf_dir, "documents"), tokenizer_file(), with_ids=False)


def judge_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's verdict from its own text and the record of its source and language section."""
    out = site_quality.judged(read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang"),
                              read_table(spark, sf_dir, "labels"), "source", "lang", drop_text=True)
    return out.withColumn("kept", out["rejection"] < 0.5)


def delete_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the line runs that an earlier place has, and how many lines went."""
    return line_dedup.without_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), count="deleted_lines")


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far benchmark items cover each document."""
    return decontaminate.contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def group_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_groups(read_table(spark, sf_dir, "documents")).drop("text_key")


def cut_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes found elsewhere, and a digest of the rest."""
    left = repeated_bytes.without_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def link_similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many embeddings are near-copies of each one, and which of each connected group is kept."""
    return vector_copies.vector_copies(read_table(spark, sf_dir, "embeddings"))


def cluster_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding after three rounds over 16 centroids."""
    return centroid_clusters.clustered(read_table(spark, sf_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document, and how usual those matches are."""
    return token_alignment.aligned_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
