"""Group documents whose word shingles have a Jaccard similarity at or above a threshold, exactly.

Candidates come from token-combination prefixes.  All shingles have one global
order: rare ones first, frequent ones last.  Two similar sets share their first
common shingle within a short prefix of that order.  If it is rare, it is an index
key by itself.  If it is frequent, so are all others they share, and a longer
prefix of the frequent ones must hold two that stand side by side in both sets;
such combinations are keys that far fewer documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import MULTIPLIER, WORD_BYTES, TextChunk, mix, small_batches, sparing, text_chunks, windows
from rivulet.session import fresh_dir, only_result

COUNTER_BITS = 20
COUNTERS_PER_ROW = 4096
SKETCH_BYTES = 256
BRIEF_WORDS = 8
BROADCAST_SETS = 1_000_000


def distinct_shingles(chunk: TextChunk, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and 63-bit value of each distinct shingle of ``length`` words of a lower-cased chunk, ordered by both.

    A document with fewer words has its whole word sequence as its only shingle.
    """
    begins, ends = chunk.runs(WORD_BYTES)
    words, owner = chunk.hashes(begins, ends), chunk.document_of(begins)
    values, first = windows(words, owner, length)
    held, start = np.bincount(owner, minlength=len(chunk)), np.searchsorted(owner, np.arange(len(chunk)))
    found, owners = [values], [owner[first]]
    for size in range(1, length):
        short = np.flatnonzero(held == size)
        total = np.zeros(len(short), np.uint64)
        for place in range(size):
            total = total * MULTIPLIER + words[start[short] + place]
        found.append(mix(total + np.uint64(size)))
        owners.append(short)
    owner, values = np.concatenate(owners), np.concatenate(found) >> np.uint64(1)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[fresh], values[fresh]


def counter(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(63 - COUNTER_BITS)).astype(np.int64)


def frequent_classes(documents: DataFrame, length: int) -> np.ndarray:
    """Marks, among 2**COUNTER_BITS classes of shingles, those clearly more frequent than chance has it.

    Every shingle of every document is counted; the table has the same size for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in sparing(batches):
            for chunk in text_chunks(batch.column("text"), lower=True):
                total += np.bincount(counter(distinct_shingles(chunk, length)[1]), minlength=len(total))
        rows = total.reshape(-1, COUNTERS_PER_ROW)
        salt = np.random.default_rng(int(total.sum())).integers(0, 64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), salt)), pa.array([row.tobytes() for row in rows])],
            ["place", "salt", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in rows["counts"])
        return pd.DataFrame({"place": rows["place"][:1], "salt": 0, "counts": [total.tobytes()]})

    schema = "place long, salt long, counts binary"
    rows = (documents.select("text").mapInArrow(count, schema).groupBy("place", "salt").applyInPandas(add, schema)
            .groupBy("place").applyInPandas(add, schema).collect())
    if not rows:
        return np.zeros(1 << COUNTER_BITS, bool)
    total = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in sorted(rows, key=lambda row: row["place"])])
    return total > total.mean() + 8 * np.sqrt(total.mean()) + 32


def index_keys(values: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of one set, given in order of value.

    At 90 percent and n shingles, a similar set misses at most n/10 of them and both
    together have at most n/9 unshared ones; sets of eight or fewer are similar only if equal.
    """
    n = len(values)
    miss, unshared = n * (100 - percent) // 100, n * (100 - percent) // percent
    if not unshared:
        return values[:0]
    rare, common = values[~frequent], values[frequent]
    keys = rare[:miss + 1]
    if len(common) * 100 >= n * percent:
        near = common[:miss + unshared + 2]
        keys = np.concatenate((keys, mix(near[:-1] * MULTIPLIER + near[1:])))
    return keys


def sketch_widths(sizes: np.ndarray) -> np.ndarray:
    """Bits of each set's parity sketch: a power of two, and no fewer than the set has shingles."""
    return np.maximum(SKETCH_BYTES * 8, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))


def parity_sketches(owner: np.ndarray, values: np.ndarray, widths: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each of its bits."""
    begin = np.concatenate((np.zeros(1, np.int64), np.cumsum(widths)))
    place = begin[owner] + (values % widths.astype(np.uint64)[owner]).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=begin[-1]) & 1).astype(np.uint8))
    return [packed[a:b].tobytes() for a, b in zip(begin[:-1] // 8, begin[1:] // 8)]


def bits_apart(left: pd.Series, right: pd.Series) -> np.ndarray:
    """In how many bits the sketches of each pair differ, the wider one folded to the width of the other."""
    widths = np.array([[len(one) // 8 for one in side] for side in (left, right)], np.int64)
    apart = np.zeros(len(left), np.int64)
    for one, other in np.unique(widths, axis=1).T:
        rows = np.flatnonzero((widths[0] == one) & (widths[1] == other))
        folded = [np.bitwise_xor.reduce(np.frombuffer(b"".join(side.iloc[rows]), np.uint64)
                                        .reshape(len(rows), -1, min(one, other)), axis=1) for side in (left, right)]
        apart[rows] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64)
    return apart


def describe_sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, text_key, number of shingles n, a key of the whole set, its index keys, parity sketch and a brief form of it."""
    frequent = documents.sparkSession.sparkContext.broadcast(np.packbits(frequent_classes(documents, length)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(frequent.value).astype(bool)
        for batch in sparing(batches):
            for chunk in text_chunks(batch.column("text"), lower=True):
                owner, values = distinct_shingles(chunk, length)
                cuts = np.searchsorted(owner, np.arange(len(chunk) + 1))
                sizes = np.diff(cuts)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(11)))))
                whole = mix(total[cuts[1:]] - total[cuts[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                common = marks[counter(values)]
                sketches = parity_sketches(owner, values, sketch_widths(sizes))
                brief = np.frombuffer(b"".join(parity_sketches(owner, values, np.full(len(chunk), BRIEF_WORDS * 64))), np.int64)
                keys = [index_keys(values[a:b], common[a:b], percent).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:])]
                rows = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(sizes), pa.array(whole, mask=sizes == 0),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                     pa.array(list(brief.reshape(len(chunk), BRIEF_WORDS)), pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n", "set_id", "keys", "sketch", "brief"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key long, n long, set_id long, keys array<long>, sketch binary, brief array<long>")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back."""
    folder = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def similar_size(left: Column, right: Column, percent: int) -> Column:
    return F.least(left, right) * 100 >= F.greatest(left, right) * percent


def may_link(one: Column, other: Column, together: Column, percent: int) -> Column:
    """False only if the brief sketches differ in more bits than similar sets of that total size can."""
    apart = reduce(Column.__add__, [F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i))))
                                    for i in range(BRIEF_WORDS)])
    return apart * (100 + percent) <= together * (100 - percent)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold.

    Parity sketches differ in at most as many bits as the sets in shingles, so they
    rule out most pairs; the rest are compared shingle by shingle.
    """
    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series, together: pd.Series) -> pd.Series:
        return pd.Series(bits_apart(left, right) * (100 + percent) <= together * (100 - percent))

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        def enough(one: bytes, other: bytes) -> bool:
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = np.sort(np.concatenate((one, other)))
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= percent * (len(one) + len(other) - shared)

        return pd.Series([enough(one, other) for one, other in zip(left, right)], dtype=bool)

    def side(frame: DataFrame, name: str, column: str) -> DataFrame:
        return frame.select(F.col("set_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in column.split()])

    close = stored(pairs.join(side(sets, "a", "n sketch"), "a").join(side(sets, "b", "n sketch"), "b")
                   .where(near("a_sketch", "b_sketch", F.col("a_n") + F.col("b_n"))).select("a", "b"), "close-pairs")
    wanted = (close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
              .join(sets.select("set_id", "source"), "set_id").select("set_id", "source.*"))
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            for chunk in text_chunks(batch.column("text"), lower=True):
                owner, found = distinct_shingles(chunk, length)
                cuts = np.searchsorted(owner, np.arange(len(chunk) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id").slice(chunk.first, len(chunk)),
                     pa.array([found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["set_id", "shingles"])

    texts = documents.select("doc_id", "text").alias("d").join(
        wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.xxhash64("d.text") == F.col("w.text_key")))
    full = stored(texts.select("set_id", "text").mapInArrow(values, "set_id long, shingles binary")
                  .dropDuplicates(["set_id"]), "full-sets")
    return stored(close.join(side(full, "a", "shingles"), "a").join(side(full, "b", "shingles"), "b")
                  .where(linked("a_shingles", "b_shingles")).select("a", "b"), "links")


def components(links: DataFrame) -> DataFrame:
    """The smallest set_id reachable from each linked set, by passing on the smallest and skipping ahead."""
    both = stored(links.union(links.select("b", "a")).distinct(), "neighbours")
    labels = stored(both.groupBy(F.col("a").alias("set_id")).agg(F.least("set_id", F.min("b")).alias("component")), "labels")
    while True:
        heard = (both.join(labels.withColumnRenamed("set_id", "b"), "b").groupBy(F.col("a").alias("set_id"))
                 .agg(F.min("component").alias("heard")))
        moved = labels.join(heard, "set_id").select("set_id", "component", F.least("component", "heard").alias("next"))
        ahead = labels.select(F.col("set_id").alias("next"), F.col("component").alias("ahead"))
        moved = stored(moved.join(ahead, "next").select("set_id", "component", F.least("next", "ahead").alias("next")), "labels")
        labels = moved.select("set_id", F.col("next").alias("component"))
        if not moved.where("next != component").head(1):
            return labels


def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose sets aren't in one component yet."""
    def group(name: str) -> DataFrame:
        return labels.select(F.col("set_id").alias(name), F.col("component").alias(f"{name}_component"))

    return (pairs.join(group("a"), "a", "left").join(group("b"), "b", "left")
            .where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b")).select("a", "b"))


def linked_sets(sets: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Components of all different sets.

    Sets with a common key are first compared with one leader of that key: each set
    with the leader it meets most often, then with those still in other components.
    Last, every pair with a common key that is still apart is compared, by brief
    sketches first.  A large group of near copies is joined by its leaders, so its
    pairs are never listed.
    """
    posts = sets.select("set_id", "n", F.explode("keys").alias("key"))
    draw = F.xxhash64("key", "set_id")
    shared = stored(posts.groupBy("key").agg(F.min(draw).alias("drawn"), F.max(draw).alias("last"))
                    .where("drawn != last").join(posts, "key").select("key", "set_id", "n", "drawn"), "shared-keys")
    leaders = shared.where(draw == F.col("drawn")).select("key", F.col("set_id").alias("leader"), F.col("n").alias("leader_n"))
    met = stored(shared.join(leaders, "key").where((F.col("set_id") != F.col("leader"))
                                                   & similar_size(F.col("n"), F.col("leader_n"), percent))
                 .groupBy("set_id", "leader").agg(F.count(F.lit(1)).alias("times")), "leaders")
    pair = F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")
    best = met.groupBy("set_id").agg(F.max_by("leader", F.struct("times", "leader")).alias("leader"))
    links = verified(best.select(*pair).distinct(), sets, documents, length, percent)
    labels = components(links)
    links = links.union(verified(apart(met.select(*pair).distinct(), labels), sets, documents, length, percent))
    labels = components(links)

    grouped = stored(shared.join(labels, "set_id", "left").select(
        "key", "set_id", "n", F.coalesce("component", "set_id").alias("component")), "grouped-keys")
    open_keys = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("key"))
    rest = grouped.join(open_keys, "key", "left_semi").join(sets.select("set_id", "brief"), "set_id")
    one, other = rest.alias("one"), rest.alias("other")
    left = one.join(other, (F.col("one.key") == F.col("other.key")) & (F.col("one.set_id") < F.col("other.set_id"))
                    & (F.col("one.component") != F.col("other.component"))
                    & similar_size(F.col("one.n"), F.col("other.n"), percent)
                    & may_link(F.col("one.brief"), F.col("other.brief"), F.col("one.n") + F.col("other.n"), percent)).select(
        F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b")).distinct()
    return components(links.union(verified(left, sets, documents, length, percent)))


def near_copy_groups(documents: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles and component_id.

    Words are separated by ASCII white space and lower-cased (A-Z).  Two documents
    are linked when their sets of shingles of ``shingle_words`` words have at least
    ``percent`` % of their union in common; component_id is the smallest doc_id
    reachable by links.  A text without words, or null, has an empty set and is linked
    with nothing.  Equal texts and repeated rows share a component.  Below 67 % two
    similar sets of frequent shingles may have no index key in common.
    """
    if shingle_words < 1 or not 67 <= percent <= 100:
        raise ValueError("shingle_words must be at least 1 and percent from 67 to 100")

    def grouped() -> DataFrame:
        described = stored(describe_sets(documents, shingle_words, percent), "shingle-sets")
        sets = stored(described.where("n > 0").groupBy("set_id").agg(
            F.first("n").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("source"),
            F.first("keys").alias("keys"), F.first("sketch").alias("sketch"), F.first("brief").alias("brief")), "different-sets")
        labels = linked_sets(sets, documents, shingle_words, percent)
        members = described.select("doc_id", "text_key", "n", "set_id").join(labels, "set_id", "left").select(
            "doc_id", "text_key", "n", F.coalesce("component", "set_id").alias("component"))
        smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
        return members.join(smallest, "component", "left").select(
            "doc_id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))

    with small_batches(documents.sparkSession):
        return only_result(documents.sparkSession, "near-copy-groups", grouped)


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """The documents, with only the one of smallest doc_id left of each group of near copies.

    Of repeated rows with one doc_id and text one stays, whatever their other columns
    hold; which one depends on their values alone.  Documents without words all stay.
    """
    chosen = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("chosen")
    others = only_result(documents.sparkSession, "other-copies", lambda: (
        near_copy_groups(documents, shingle_words, percent)
        .groupBy(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"), chosen)
        .agg(F.count(F.lit(1)).alias("held")).where("not chosen or held > 1")))
    if others.count() <= BROADCAST_SETS:
        others = F.broadcast(others)
    same = F.col("d.doc_id").eqNullSafe(F.col("o.other_id")) & (F.xxhash64("d.text") == F.col("o.other_key"))
    repeated = documents.alias("d").join(others.where("chosen").alias("o"), same, "left_semi")
    row = F.struct(*[repeated[f"`{name}`"] for name in repeated.columns])
    once = repeated.groupBy("doc_id", F.xxhash64("text").alias("text_key")).agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")).select("row.*")
    return documents.alias("d").join(others.alias("o"), same, "left_anti").unionByName(once)
