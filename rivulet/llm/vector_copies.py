"""Near-copies among embeddings by product quantisation, confirmed by exact cosine.

Unit vectors are filed in coarse inverted lists.  What remains of a vector after its
list's centroid is coded by subspace: the number of the nearest code word for every four
dimensions.  A vector is compared with the codes of its own list and of every list whose
border is near enough for a similar vector to lie beyond it.  Distances come from a
table of the vector's distances to all code words.  The length of what a code leaves out
is kept with it, so the table never rules out a similar vector.  What is left is
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.vectors import matrix, usable
from rivulet.operators.components import connected_components
from rivulet.session import stored

MOST_LISTS = 4096
SAMPLE_PER_LIST = 64
CODE_WORDS = 16
CODE_WIDTH = 4
TILE_ROWS = 2048
PAIRS_AT_ONCE = 1 << 16


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows ** 2).sum(1))[:, None]


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * rows @ centres.T


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = [squared_distances(rows[i:i + TILE_ROWS], centres).argmin(1) for i in range(0, len(rows), TILE_ROWS)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def centres_of(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means centres, begun with evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        owner = nearest(rows, centres)
        held, total = np.bincount(owner, minlength=len(centres)), np.zeros_like(centres)
        np.add.at(total, owner, rows)
        centres[held > 0] = total[held > 0] / held[held > 0][:, None]
    return centres


@dataclass
class ProductCodes:
    """Coarse centroids and, for each subspace of the remainders, its code words."""

    coarse: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> ProductCodes:
        coarse = centres_of(sample, lists)
        rest = cls.parts(sample - coarse[nearest(sample, coarse)])
        words = np.zeros((rest.shape[1], CODE_WORDS, CODE_WIDTH))
        for place in range(len(words)):
            found = centres_of(rest[:, place], CODE_WORDS)
            words[place] = found[np.arange(CODE_WORDS) % len(found)]
        return cls(coarse, words)

    @staticmethod
    def parts(rows: np.ndarray) -> np.ndarray:
        """Rows cut into subspaces, the last filled up with zeros."""
        return np.pad(rows, ((0, 0), (0, -rows.shape[1] % CODE_WIDTH))).reshape(len(rows), -1, CODE_WIDTH)

    def encode(self, rows: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each row's remainder, and the length of what the code leaves out."""
        rest = self.parts(rows - self.coarse[owner])
        codes = np.stack([nearest(rest[:, place], words) for place, words in enumerate(self.words)], 1)
        missed = rest - self.words[np.arange(len(self.words)), codes]
        return codes.astype(np.uint8), np.sqrt((missed ** 2).sum((1, 2)))

    def distances(self, rows: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from whole rows to the coded rows of one list, summed from table entries."""
        rest = self.parts(rows - self.coarse[number]).astype(np.float32)
        total = np.zeros((len(rows), len(codes)), np.float32)
        for place, words in enumerate(self.words.astype(np.float32)):
            total += squared_distances(rest[:, place], words).take(codes[:, place], 1)
        return total

    def probes(self, rows: np.ndarray, owner: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for each later list whose border is within ``radius`` of the row."""
        away = squared_distances(rows, self.coarse)
        apart = np.sqrt(np.maximum(squared_distances(self.coarse, self.coarse), 0))[owner]
        near = away - away[np.arange(len(rows)), owner][:, None] <= 2 * radius * apart
        return np.nonzero(near & (np.arange(len(self.coarse)) > owner[:, None]))


def counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one run after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def roots(one: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """The smallest row connected with each of ``count`` rows."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[one], label[other])
        moved = label.copy()
        for side in (one, other, label[one], label[other]):
            np.minimum.at(moved, side, low)
        moved = moved[moved]
        if (moved == label).all():
            return label
        label = moved


def similar(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """True for each pair of rows whose cosine reaches ``least``."""
    sizes = [np.sqrt((side ** 2).sum(1)) for side in (left, right)]
    found = [np.einsum("ij,ij->i", left[a], right[b]) / (sizes[0][a] * sizes[1][b]) >= least for a, b in
             (tuple(side[i:i + PAIRS_AT_ONCE] for side in pairs) for i in range(0, len(pairs[0]), PAIRS_AT_ONCE))]
    return np.concatenate(found) if found else np.zeros(0, bool)


def links(vectors: DataFrame, codes: ProductCodes, width: int, least: float, reach: float) -> DataFrame:
    """node, links, root: for tiles of the comparison, how many vectors each is linked with and one it is connected with.

    A list is cut into parts and its visitors into shares, so that a tile has a bounded
    number of both.  Each pair of vectors meets in one tile at most.
    """
    spark, radius = vectors.sparkSession, float(np.sqrt(max(2 - 2 * least, 0)))
    kind = vectors.schema["node"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix(batch.column("vector"), width))
            owner = nearest(rows, codes.coarse)
            code, missed = codes.encode(rows, owner)
            row, probed = codes.probes(rows, owner, radius * reach + 1e-9)
            visits = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32), pa.array(probed.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(owner.astype(np.int32)), pa.array([one.tobytes() for one in code], pa.binary()), pa.array(missed), visits],
                [*batch.schema.names, "list", "code", "missed", "visits"])

    filed = stored(vectors.select("node", "copies", "vector", F.xxhash64("node").alias("draw")).mapInArrow(
        encode, f"node {kind}, copies long, vector array<double>, draw long, list int, code binary, missed double, visits array<int>"),
        "filed-vectors")
    held, visited = (np.zeros(len(codes.coarse), np.int64) for _ in range(2))
    for total, column in ((held, F.col("list")), (visited, F.explode("visits"))):
        for row in filed.select(column.alias("list")).groupBy("list").count().collect():
            total[row["list"]] = row["count"]
    parts = -(-held // TILE_ROWS)
    shares = -(-(visited + np.where(parts > 1, held, 0)) // (2 * TILE_ROWS)) + 1
    first_tile = np.cumsum(parts * shares) - parts * shares

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, draw = batch.column("list").to_numpy(), batch.column("draw").to_numpy().view(np.uint64)
            part = (draw % np.maximum(parts[own], 1).astype(np.uint64)).astype(np.int64)
            probed = batch.column("visits")
            visitor = np.concatenate((np.arange(len(own)), np.repeat(np.arange(len(own)), probed.value_lengths().to_numpy())))
            target = np.concatenate((own, probed.flatten().to_numpy()))
            place = counted(parts[target])
            visitor, target = np.repeat(visitor, parts[target]), np.repeat(target, parts[target])
            later = (target != own[visitor]) | (place > part[visitor])
            visitor, target, place = visitor[later], target[later], place[later]
            share = 1 + ((draw[visitor] >> np.uint64(32)) % np.maximum(shares[target] - 1, 1).astype(np.uint64)).astype(np.int64)
            resident = np.repeat(np.arange(len(own)), shares[own])
            copy = counted(shares[own])
            tile = np.concatenate((first_tile[target] + place * shares[target] + share,
                                   first_tile[own[resident]] + part[resident] * shares[own[resident]] + copy))
            rows = batch.select(["node", "copies", "vector", "code", "missed"]).take(pa.array(np.concatenate((visitor, resident))))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(tile), pa.array(np.concatenate((target, own[resident])).astype(np.int32)),
                 pa.array(np.arange(len(tile)) >= len(visitor)), pa.array(np.concatenate((np.zeros(len(visitor), bool), copy == 0)))],
                [*rows.schema.names, "tile", "list", "lives", "alone"])

    def compare(table: pa.Table) -> pa.Table:
        lives = table["lives"].to_numpy()
        order = np.argsort(~lives, kind="stable")
        table = table.take(pa.array(order)).combine_chunks()
        residents, alone = int(lives.sum()), bool(table["alone"][0].as_py())
        rows = matrix(table["vector"].chunk(0), width)
        size = table["vector"].chunk(0).value_lengths().to_numpy()
        code = np.frombuffer(b"".join(table["code"].to_pylist()[:residents]), np.uint8).reshape(residents, -1)
        bound = ((radius + table["missed"].to_numpy()[:residents]) ** 2 + 1e-4).astype(np.float32)
        visitors = np.arange(residents) if alone else np.arange(residents, len(rows))
        found = []
        for start in range(0, len(visitors), TILE_ROWS):
            some = visitors[start:start + TILE_ROWS]
            near = codes.distances(unit(rows[some]), int(table["list"][0].as_py()), code) <= bound
            if alone:
                near &= some[:, None] < np.arange(residents)
            one, other = np.nonzero(near)
            one = some[one]
            fits = (size[one] == size[other]) & similar(rows, rows, (one, other), least)
            found.append((one[fits], other[fits]))
        one, other = (np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        copies = table["copies"].to_numpy()
        count = np.bincount(one, copies[other], len(rows)) + np.bincount(other, copies[one], len(rows))
        linked = np.flatnonzero(count)
        node = table["node"].combine_chunks()
        return pa.table({"node": node.take(pa.array(linked)), "links": count[linked].astype(np.int64),
                         "root": node.take(pa.array(roots(one, other, len(rows))[linked]))})

    dealt = filed.mapInArrow(deal, f"node {kind}, copies long, vector array<double>, code binary, missed double, "
                                   "tile long, list int, lives boolean, alone boolean")
    return stored(dealt.groupBy("tile").applyInArrow(compare, f"node {kind}, links long, root {kind}"), "vector-links")


def vector_copies(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  least_cosine: float = 0.95, reach: float = 0.4) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Two vectors of equal length are linked when their cosine, in double precision, is at
    least ``least_cosine``.  n_links counts the other rows linked with a row, component_id
    is the smallest id reachable by links, and kept is true for the row with that id.
    Equal vectors are compared once and counted as often as they occur.  Vectors that are
    null, empty or zero, hold null or non-finite components, or have no id, are linked
    with nothing.  Rows that share an id share their links.

    ``reach`` is how far beyond a list's border a vector looks, as a share of the radius
    within which similar vectors lie.  At 1 no link can be missed; a similar vector
    in a random direction lies within 0.4 in 999 of 1000 cases already at 64 dimensions.
    The index is fitted on up to 64 vectors for each of its lists, at most 4096 of them.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(
        F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.col("vector")))
    keys = [F.xxhash64(F.lit(seed), "vector").alias(f"key{seed}") for seed in (1, 2)]
    different = stored(rows.where("vector is not null").groupBy(*keys).agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "different-vectors")
    size = different.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    facts = different.select("key1", "key2", "node", "copies")
    if size["rows"]:
        lists = min(MOST_LISTS, int(np.ceil(np.sqrt(size["rows"]))))
        sample = different.orderBy("key1", "key2").limit(lists * SAMPLE_PER_LIST).select("vector").toArrow()
        codes = ProductCodes.fit(unit(matrix(sample["vector"].combine_chunks(), size["width"])), lists)
        found = links(different, codes, size["width"], least_cosine, reach)
        facts = (facts.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                 .join(connected_components(found, "node", "root"), "node", "left"))
    else:
        facts = facts.withColumns({"links": F.lit(0), "component": F.col("node")})
    facts = stored(facts.where("links > 0 or copies > 1").select(
        "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component")), "linked-vectors")
    component = F.coalesce("component", "id")
    return (rows.select("id", *[F.when(F.col("vector").isNotNull(), key).alias(f"key{i}") for i, key in enumerate(keys, 1)])
            .join(facts, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
