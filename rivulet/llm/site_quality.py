"""Hierarchical quality classifier: a document's own text, weighed with its site's record."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import small_batches, sparing
from rivulet.llm.ngram_model import SAMPLE_BYTES, SAMPLE_ROWS, fitted_models
from rivulet.session import fresh_dir, only_result

BROADCAST_GROUPS = 100_000
BROADCAST_KEYS = 1_000_000


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_text_evidence(documents: DataFrame, labels: DataFrame, name: str, sample_rows: int,
                       sample_bytes: int, drop_text: bool) -> DataFrame:
    """Append the chance, by its text alone, that a document is poor or toxic."""
    models = fitted_models(documents, labels, sample_rows, sample_bytes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            poor, toxic = (model.probability(batch.column("text")) for model in models)
            out = batch.append_column(name, pa.array(1 - (1 - poor) * (1 - toxic)))
            yield out.drop_columns(["text"]) if drop_text else out

    kept = documents.drop("text") if drop_text else documents
    schema = kept.withColumn(name, F.lit(0.0)).schema
    return documents.mapInArrow(score, schema)


def prior_strength(rate: Column, count: Column, expected: Column, total: Column) -> Column:
    """How many documents the parent's rate is worth, from the spread of the groups' rates (moments)."""
    noise = total * (1 - total)
    spread = F.sum(count * (rate - expected) ** 2) - F.count(F.lit(1)) * noise
    between = F.greatest(spread / F.sum(count), F.lit(1e-6))
    return F.least(F.greatest(noise / between - 1, F.lit(1.0)), F.lit(1e6))


def site_rates(scored: DataFrame, host: Column, path: Column, score: str) -> DataFrame:
    """Per host and path: their document counts and summed scores, with the global rate and both strengths."""
    paths = (scored.groupBy(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
             .agg(F.count(F.lit(1)).alias("path_n"), F.sum(score).alias("path_sum")))
    hosts = paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum"))
    overall = hosts.agg((F.sum("host_sum") / F.sum("host_n")).alias("rate"))
    host_rate, path_rate = F.col("host_sum") / F.col("host_n"), F.col("path_sum") / F.col("path_n")
    over_hosts = hosts.crossJoin(F.broadcast(overall)).groupBy("rate").agg(
        prior_strength(host_rate, F.col("host_n"), F.col("rate"), F.first("rate")).alias("host_weight"))
    joined = paths.join(hosts, "host").crossJoin(F.broadcast(over_hosts))
    over_paths = joined.agg(
        prior_strength(path_rate, F.col("path_n"), host_rate, F.first("rate")).alias("path_weight"))
    return joined.crossJoin(F.broadcast(over_paths))


def odds(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def judged(documents: DataFrame, labels: DataFrame, host: str, path: str, *, verdict: str = "rejection",
           sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES, drop_text: bool = False) -> DataFrame:
    """Append to each document the chance that it should be rejected.

    Three levels are combined: the text's own evidence from an n-gram classifier
    fitted on at most ``sample_rows`` labelled rows of about ``sample_bytes`` together; the mean evidence of the
    document's ``path`` within its ``host``, shrunk towards the host's; and the
    host's, shrunk towards the mean of all documents.  How strongly sparse groups
    are shrunk follows from the spread between groups.  A document's own score is
    left out of the record of its site.

    Null hosts and paths count as empty ones, null texts as empty; every input row
    is returned once.  The scored rows are written to the shared work folder, so
    the classifier runs once.
    """
    spark = documents.sparkSession
    score = free_name(documents, "text_evidence")
    written = fresh_dir(spark, "scored")
    with small_batches(spark):
        with_text_evidence(documents, labels, score, sample_rows, sample_bytes, drop_text).write.parquet(written)
    scored = spark.read.parquet(written)
    rates_dir = fresh_dir(spark, "site-rates")
    site_rates(scored, F.col(host), F.col(path), score).write.parquet(rates_dir)
    rates = spark.read.parquet(rates_dir)
    if rates.count() <= BROADCAST_GROUPS:
        rates = F.broadcast(rates)
    left, right = scored.alias("scored"), rates.alias("rates")
    own, group = F.col(f"scored.{score}"), lambda name: F.col(f"rates.{name}")
    host_rate = ((group("host_sum") - own + group("host_weight") * group("rate"))
                 / (group("host_n") - 1 + group("host_weight")))
    path_rate = ((group("path_sum") - own + group("path_weight") * host_rate)
                 / (group("path_n") - 1 + group("path_weight")))
    logit = odds(own) + odds(path_rate) - odds(group("rate"))
    same_site = ((F.coalesce(F.col(f"scored.{host}"), F.lit("")) == group("host"))
                 & (F.coalesce(F.col(f"scored.{path}"), F.lit("")) == group("path")))
    return left.join(right, same_site).select(
        "scored.*", host_rate.alias(free_name(scored, "host_rate")),
        path_rate.alias(free_name(scored, "path_rate")),
        (1 / (1 + F.exp(-logit))).alias(free_name(scored, verdict)))


def accepted(documents: DataFrame, labels: DataFrame, host: str, path: str, most: float = 0.5) -> DataFrame:
    """The documents whose chance of rejection stays under ``most``, with their own columns only.

    Only keys of the rejected ones are written, not the texts.  Documents with one text,
    host and path have one verdict, so a hash of these three is the key.
    """
    key = F.xxhash64(*[F.coalesce(F.col(name), F.lit("")) for name in ("text", host, path)])

    def rejected() -> DataFrame:
        verdicts = judged(documents.select("doc_id", "text", host, path, key.alias("document_key")), labels, host, path, drop_text=True)
        return verdicts.where(~F.coalesce(F.col("rejection") < most, F.lit(False))).select("document_key").distinct()

    gone = only_result(documents.sparkSession, "rejected", rejected)
    if gone.count() <= BROADCAST_KEYS:
        gone = F.broadcast(gone)
    return documents.join(gone, key == gone["document_key"], "left_anti")
