"""Groups of rows connected by links, through chains of any length.

The smallest id of a group is found by star contraction: in turn, every node passes
its smallest neighbour to its other neighbours, and every link to a node that has a
smaller neighbour itself moves on to that one.  Long chains fold up by large factors
in each pass, so the number of passes grows with the logarithm of the chain length.
No group is ever gathered in one task: only minima are aggregated, and the joins are
plain inner or left joins over written tables, which adaptive execution can split.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import stored


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component`` for every linked node that isn't the smallest of its group.

    ``component`` is the smallest id reachable from the node by links in either
    direction.  Nodes without a row are their own component.  Links with a null end,
    or from a node to itself, mean nothing; repeated links count once.
    """
    a, b = F.col(one), F.col(other)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    while True:
        nearest = links.groupBy("node").agg(F.min("near").alias("near"), F.max("near").alias("farthest"))
        several = nearest.where("near != farthest").select("node", F.col("near").alias("root"))
        met = links.join(several, "node").where("near != root").select(F.col("near").alias("node"), F.col("root").alias("near"))
        stars = stored(nearest.select("node", "near").union(met).distinct(), "stars")
        beyond = stored(stars.groupBy(F.col("node").alias("near")).agg(F.min("near").alias("beyond")), "beyond")
        links = stored(stars.join(beyond, "near", "left").groupBy("node", F.coalesce("beyond", "near").alias("near"))
                       .agg(F.max(F.col("beyond").isNotNull()).alias("moved")), "links")
        if links.where("moved").isEmpty() and several.isEmpty():
            return links.select("node", F.col("near").alias("component"))


def groups_by_equal_keys(rows: DataFrame, id_column: str, keys: Sequence[Column]) -> DataFrame:
    """Components of rows that share any of several kinds of key, as :func:`connected_components` returns them.

    A null key equals nothing.  Each key's rows are linked to the smallest id that has
    the key, so a key shared by n rows gives n links, not all pairs.
    """
    marked = rows.select(F.col(id_column).alias("node"), F.posexplode(F.array(*keys)).alias("kind", "key")).where("key is not null")
    shared = stored(marked.groupBy("kind", "key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                    .where("first != last").select("kind", "key", "first"), "shared-keys")
    return connected_components(marked.join(shared, ["kind", "key"]), "node", "first")
