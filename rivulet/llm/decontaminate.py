"""Find benchmark passages in documents by a set join on word shingles, in built-in functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import fresh_dir, only_result

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_SHINGLES = 500_000
DOCUMENT_MARK = -1


def word_list(text: Column) -> Column:
    """Words of digits, lower-cased letters and non-ASCII characters; an outer separator leaves an empty one."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), SEPARATORS, -1)


def word_count(words: Column) -> Column:
    """The words in such a list without the empty ones at its ends."""
    size = F.size(words)
    return (size - (F.element_at(words, 1) == "").cast("int")
            - ((size > 1) & (F.element_at(words, -1) == "")).cast("int")).cast("long")


def shingles(words: Column) -> Column:
    """Each word with the two that follow it."""
    size = F.size(words)
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c"))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """Every shingle of every item: item_id, a key of the text, its words n, the place k and the words a, b, c."""
    words = F.filter(word_list(F.col("text")), lambda word: word != "")
    return (benchmark.where("item_id is not null").select("item_id", words.alias("words")).where(F.size("words") > 0).distinct()
            .select("item_id", F.xxhash64("words").alias("version"), F.size("words").alias("n"),
                    F.posexplode(shingles(F.col("words"))).alias("k", "s"))
            .select("item_id", "version", "n", "k", "s.*").where((F.col("k") == 0) | F.col("c").isNotNull()))


def small(frame: DataFrame, rows: int = BROADCAST_SHINGLES) -> DataFrame:
    """Hint a broadcast if the frame has at most ``rows`` rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def shared_shingles(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents hold a benchmark shingle, with one extra row (DOCUMENT_MARK) for every document.

    ``known`` has the words a, b, c and a number.  The text is split once; what comes
    out is in proportion to what documents share with the benchmark.
    """
    mark = F.array(F.lit(""), F.lit(""), F.lit(""))
    rows = (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), word_list(F.col("text")).alias("w"))
            .select("doc_id", "row", word_count(F.col("w")).alias("n_words"),
                    F.posexplode(shingles(F.concat(mark, F.col("w")))).alias("position", "s"))
            .select("doc_id", "row", "n_words", "position", "s.*"))
    everywhere = known.sparkSession.range(1).select(
        *[F.lit("").alias(name) for name in "abc"], F.lit(DOCUMENT_MARK).cast("long").alias("shingle"))
    return (rows.join(small(known.unionByName(everywhere)), ["a", "b", "c"])
            .select("doc_id", "row", "n_words", "position", "shingle"))


def short_matches(documents_rows: DataFrame, short: DataFrame) -> DataFrame:
    """Occurrences of items of one or two words."""
    same = (F.col("d.a") == F.col("i.a")) & (F.col("i.b").isNull() | (F.col("d.b") == F.col("i.b")))
    return (documents_rows.alias("d").join(small(short).alias("i"), same)
            .select("row", "item_id", F.col("position").alias("first"), (F.col("position") + F.col("n")).alias("last")))


def measured(documents: DataFrame, benchmark: DataFrame, window: int, percent: int) -> DataFrame:
    """The result of ``contamination`` with a key (``row``) of each document's id and text."""
    spark = documents.sparkSession
    items_dir, found_dir = fresh_dir(spark, "benchmark-shingles"), fresh_dir(spark, "shared-shingles")
    item_shingles(benchmark).withColumn("shingle", F.xxhash64("a", "b", "c")).write.parquet(items_dir)
    items = spark.read.parquet(items_dir)
    long_items = items.where("n >= 3")
    shared_shingles(documents, long_items.select("a", "b", "c", "shingle").distinct()).write.parquet(found_dir)
    found = spark.read.parquet(found_dir)
    hits = found.where(F.col("shingle") != DOCUMENT_MARK)

    counts = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("rarity"))
    span = F.least(F.col("n"), F.lit(window)) - 2
    inside = Window.partitionBy("item_id", "version").orderBy("k").rowsBetween(0, window - 3)
    rarest = (long_items.join(counts, "shingle").withColumn("first", F.min(F.struct("rarity", "k")).over(inside))
              .withColumn("held", F.count(F.lit(1)).over(inside)).where(F.col("held") >= span)
              .select("item_id", "version", F.col("first.k").alias("k")).distinct().withColumn("needed", F.lit(True)))
    places = long_items.join(rarest, ["item_id", "version", "k"], "left").select(
        "item_id", "version", "k", "shingle", span.alias("span"), F.coalesce("needed", F.lit(False)).alias("needed"))
    aligned = hits.join(small(places), "shingle").withColumn("shift", F.col("position") - F.col("k"))
    alignment = Window.partitionBy("row", "item_id", "version", "shift")
    runs = (aligned.withColumn("passes", F.max("needed").over(alignment)).where("passes")
            .withColumn("run", F.col("k") - F.dense_rank().over(alignment.orderBy("k")))
            .groupBy("row", "item_id", "version", "shift", "run")
            .agg(F.min("position").alias("first"), (F.max("position") + 3).alias("last"), F.first("span").alias("span"))
            .where(F.col("last") - F.col("first") - 2 >= F.col("span")).select("row", "item_id", "first", "last"))
    short = items.where("n < 3")
    if short.head(1):
        rows = (documents.select(F.xxhash64("doc_id", "text").alias("row"),
                                 F.posexplode(shingles(word_list(F.col("text")))).alias("position", "s"))
                .select("row", (F.col("position") + 3).alias("position"), "s.*"))
        runs = runs.unionByName(short_matches(rows, short))

    before = F.max("last").over(Window.partitionBy("row").orderBy("first", "last", "item_id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("last") - F.greatest("first", F.coalesce(before, F.lit(0))), F.lit(0))
    matched = (runs.withColumn("new", new).groupBy("row")
               .agg(F.sum("new").cast("long").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items")))
    hit, ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (found.where((F.col("shingle") == DOCUMENT_MARK) & (F.col("position") == 0)).join(matched, "row", "left")
            .select("row", "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort(ids), ","), 256).alias("items_sha256"),
                    ((hit > 0) & (100 * hit >= percent * F.col("n_words"))).alias("contaminated")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """One row per document: how many of its words benchmark items cover, and by which items.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one.  Every document word inside an occurrence of a window is hit; a document is
    contaminated when at least ``percent`` of its words are hit.  Returns doc_id,
    n_words, n_hit, n_items, items_sha256 (over the sorted, comma-joined item ids) and
    contaminated.

    Steps: find where documents hold three-word shingles of the benchmark; order the
    shingles by how often the corpus has them, and let only those alignments of an
    item with a document through that hold the rarest shingle of one of the item's
    windows; an unbroken run of shingles along such an alignment that is as long as a
    window is an exact occurrence.

    Null and empty texts have no words and are clean; so is every document if the
    benchmark is empty.  Items without an id are left out.  Repeated rows give repeated results.
    """
    return measured(documents, benchmark, window, percent).drop("row")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """The documents that ``contamination`` doesn't mark, with all their columns."""
    marked = small(only_result(documents.sparkSession, "contaminated", lambda: (
        measured(documents, benchmark, window, percent).where("contaminated").select("row").distinct()))).alias("m")
    return documents.alias("d").join(marked, F.xxhash64("d.doc_id", "d.text") == F.col("m.row"), "left_anti")
