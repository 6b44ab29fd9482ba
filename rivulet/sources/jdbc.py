"""Relational sources over JDBC: guarded single reads and parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.usercode import check_read_only
from rivulet.sources.partitioned import read_jdbc_partitioned


def read_sql(spark: SparkSession, url: str, *, query: str | None = None, table: str | None = None,
             properties: dict | None = None, fetchsize: int = 50_000,
             max_rows: int | None = None) -> DataFrame:
    """Read a table or the result of a read-only query over JDBC.

    A query must be one statement starting with SELECT or WITH; anything
    else is refused before connecting.  ``max_rows`` limits the rows read
    (Spark pushes the limit into the database query).
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetchsize))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("query", check_read_only(query)) if query else reader.option("dbtable", table)
    df = reader.load()
    return df.limit(max_rows) if max_rows is not None else df


__all__ = ["read_sql", "read_jdbc_partitioned"]
