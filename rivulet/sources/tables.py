"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` lazily; filters and projections applied
    later are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, base_dir: str, names) -> None:
    """Expose tables as temporary views, for SQL steps that name them."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
