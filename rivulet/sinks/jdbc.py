"""Relational load targets over JDBC: append and replace keeping the table definition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000,
               partitions: int | None = None) -> None:
    """Load ``df`` into a database table.

    ``append`` inserts (creating the table when missing); ``replace`` empties
    the table with TRUNCATE and inserts, keeping its definition.  Each Spark
    partition writes over its own connection in batches of ``batch_size``;
    ``partitions`` bounds the number of concurrent connections.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if mode == "replace":
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
