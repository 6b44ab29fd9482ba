"""Stable shards for training rows: jump consistent hashing and gapless slots."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import fresh_dir


def jump_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it stays when shards are appended, or moves to a new one."""
    state = keys.astype(np.uint64)
    place, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active):
        place[active] = jump[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump[active] = ((place[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        active = active[jump[active] < shards]
    return place


def shard_rows(documents: DataFrame, shards: int) -> DataFrame:
    """One row per document: its size, the checksum of its text, its shard and its slot there.

    The doc_id and the number of shards alone decide the shard (``law`` is "key");
    ``grown_shard`` is where the row lies once one more shard is appended.  Slots
    count from 0 without gaps in each shard.  A size is the text's UTF-8 bytes plus
    eight for the id; a null text has none.  Rows with a null id share one shard,
    and repeated rows get slots of their own.

    Rows are numbered within one shard of one input partition, and these groups are
    then placed one after another, so no task holds a whole shard.
    """
    @F.pandas_udf("shard int, grown_shard int")
    def place(hashes: pd.Series) -> pd.DataFrame:
        keys = hashes.to_numpy(np.int64).view(np.uint64)
        return pd.DataFrame({"shard": jump_shard(keys, shards).astype(np.int32),
                             "grown_shard": jump_shard(keys, shards + 1).astype(np.int32)})

    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    staged = fresh_dir(spark, "shards")
    (documents.select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
                      F.crc32(text.cast("binary")).alias("text_crc32"), F.spark_partition_id().alias("part"))
     .withColumn("placed", place(F.xxhash64("doc_id"))).select("*", "placed.*").drop("placed").write.parquet(staged))
    rows = spark.read.parquet(staged)
    before = F.sum("held").over(Window.partitionBy("shard").orderBy("part")) - F.col("held")
    groups = (rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("held"))
              .select("shard", "part", before.alias("before")))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order)).join(groups, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))
