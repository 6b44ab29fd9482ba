"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers begin a token at every blank that follows a printing character, so a
text is cut there and each distinct word of a batch is tokenized and aligned once.
The alignment runs in Arrow: token lists are flattened with the index of their word,
running sums of token lengths within each word give the ends of the tokens, and a full
outer hash join on (word, end) cuts the word into the shortest ranges that one token of
either side covers.  Each such range links two tokens; an end that both sides share
closes a group.  Counts of linked id pairs are grouped per batch and merged by Spark.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm.batches import byte_table, text_chunks
from rivulet.session import stored

CHUNK_BYTES = 1 << 22
LONGEST_WORD = 50_000
BROADCAST_PAIRS = 4_000_000
BLANK = "▁"

# How byte-level vocabularies of this kind split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes after which a blank may not begin a word: ASCII white space and the last bytes
# of white space outside ASCII.
NO_WORD_END = byte_table(bytes([*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE file; strings of special tokens are plain text.

    The vocabulary is in order of its merges, so tiktoken gives the same ids several
    times faster.  Its search for words can't take very long ones, which go to the
    tokenizer of the file itself.
    """

    def __init__(self, file: str):
        self.file = file
        with open(file, encoding="utf-8") as opened:
            model = json.load(opened)["model"]
        letters, vocabulary = byte_letters(), model["vocab"]
        ranks = {bytes(letters[x] for x in token): number for token, number in vocabulary.items() if letters.keys() >= set(token)}
        if [vocabulary["".join(pair)] for pair in model["merges"]] != list(range(256, 256 + len(model["merges"]))):
            raise ValueError(f"the token ids of {file} aren't in order of its merges")
        self.pieces = sorted(ranks, key=ranks.get)
        self.model = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        if max(map(len, words), default=0) <= LONGEST_WORD:
            return list(map(self.model.encode_ordinary, words))
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return [one.ids for one in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokenizer:
    """A piece model that puts a blank before each text."""

    def __init__(self, file: str):
        self.model = SentencePieceProcessor(model_file=file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(BLANK, " ").encode()
                       for i, name in enumerate(names)]
        self.blank = [self.model.piece_to_id(BLANK)]
        self.cuts_at_blanks = not any(BLANK in name.lstrip(BLANK) for name in names)

    def encode(self, words: list[str]) -> list[list[int]]:
        return [ids if len(word) > 1 else self.blank
                for word, ids in zip(words, self.model.encode([word[1:] for word in words], num_threads=1))]


def joined(texts: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Runs of consecutive texts, of the given sizes, each joined by a mark."""
    runs = pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), texts)
    return pc.binary_join(runs, pa.scalar(mark, pa.large_string()))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of consecutive whole numbers; runs have the given sizes."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def token_ends(ids: list[list[int]], pieces: pa.Array, words: pa.Array, name: str) -> tuple[pa.Table, np.ndarray]:
    """Word, end within the word and id of each token, and which words the tokens' bytes spell exactly."""
    nested = pa.array(ids, pa.large_list(pa.int32()))
    flat, word = pc.list_flatten(nested), pc.list_parent_indices(nested).to_numpy()
    total = np.cumsum(pc.binary_length(pc.take(pieces, flat)).to_numpy())
    last = np.cumsum(np.bincount(word, minlength=len(words)))
    bounds = np.concatenate(([0], total))[np.concatenate(([0], last))]
    before = bounds[:-1]
    spelled = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pc.take(pieces, flat).buffers()[2]])
    return pa.table({"word": word, "end": total - before[word], name: flat}), pc.equal(spelled, words).to_numpy(zero_copy_only=False)


@dataclass
class AlignedWords:
    """Of each distinct word: whether both sides spell it, its counts and groups; and all links (word, a, b)."""

    fits: np.ndarray
    counts: dict[str, np.ndarray]
    groups: pa.Array
    links: pa.Table


class Aligner:
    """Aligns the tokens of two tokenizer files."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.pieces = [pa.array(side.pieces, pa.large_binary()) for side in (self.a, self.b)]

    def words(self, chunk) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of a chunk's texts, each text begun with a blank, and how many each text has; empty texts have none."""
        sizes = np.diff(chunk.offsets)
        starts = (chunk.offsets[:-1] + np.cumsum(sizes > 0) - (sizes > 0))[sizes > 0]
        data = np.insert(chunk.data, chunk.offsets[:-1][sizes > 0], 32)
        begins = (data == 32) & ~NO_WORD_END[np.roll(data, 1)] & self.b.cuts_at_blanks
        begins[starts] = True
        places = np.flatnonzero(begins)
        offsets = np.append(places, len(data))
        held = np.zeros(len(chunk), np.int64)
        held[sizes > 0] = np.diff(np.append(np.searchsorted(places, starts), len(places)))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return words.dictionary_encode(), held

    def align(self, words: pa.Array) -> AlignedWords:
        texts = [word.decode() for word in words.to_pylist()]
        (a, a_fits), (b, b_fits) = (token_ends(side.encode(texts), pieces, words, name)
                                    for side, pieces, name in zip((self.a, self.b), self.pieces, "ab"))
        fits = a_fits & b_fits
        a, b = (side.filter(pa.array(fits[side["word"].to_numpy()])) for side in (a, b))
        ranges = a.join(b, ["word", "end"], join_type="full outer", use_threads=False).sort_by(
            [("word", "ascending"), ("end", "ascending")]).combine_chunks()
        has_a, has_b = (pc.is_valid(ranges[name]).to_numpy() for name in "ab")
        word, closes = ranges["word"].to_numpy(), has_a & has_b
        group, closed = np.cumsum(closes) - closes, int(closes.sum())
        texts = [joined(pc.drop_null(ranges[name].combine_chunks()).cast(pa.large_string()), np.bincount(group[has], minlength=closed), ",")
                 for name, has in (("a", has_a), ("b", has_b))]
        per_word = {name: np.bincount(word[rows], minlength=len(words)) for name, rows in
                    zip(COUNTS, (has_a, has_b, closes, np.ones(len(word), bool)))}
        groups = joined(pc.binary_join_element_wise(*texts, pa.scalar("|", pa.large_string())), per_word["n_groups"], ";")
        links = pa.table({"word": word} | {name: pc.fill_null_backward(ranges[name]) for name in "ab"})
        return AlignedWords(fits, per_word, groups, links)

    def chunks(self, column: pa.Array) -> Iterator[tuple]:
        """Each chunk of texts with the word index and word count of its texts, its aligned words and which texts fit."""
        for chunk in text_chunks(column, limit=CHUNK_BYTES):
            words, held = self.words(chunk)
            aligned, index = self.align(words.dictionary), words.indices.to_numpy()
            fits = sums(~aligned.fits[index], held) == 0
            yield chunk, index, held, aligned, fits


def linked_pairs(index: np.ndarray, aligned: AlignedWords) -> pa.Table:
    """How many links hold each id pair, over the given word occurrences."""
    times = np.bincount(index, minlength=len(aligned.fits))[aligned.links["word"].to_numpy()]
    return (aligned.links.select(["a", "b"]).append_column("links", pa.array(times)).filter(pa.array(times > 0))
            .group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["a", "b", "links"]))


def pair_counts(documents: DataFrame, byte_file: str, piece_file: str, text_column: str = "text") -> DataFrame:
    """a, b, links: how many links of the whole corpus hold each pair of token ids; ``best`` marks the highest of each b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for _, index, held, aligned, fits in aligner.chunks(batch.column(0)):
                yield from linked_pairs(index[np.repeat(fits, held)], aligned).to_batches()

    pairs = stored(documents.select(text_column).mapInArrow(count, "a int, b int, links long")
                   .groupBy("a", "b").agg(F.sum("links").alias("links")), "token-pairs")
    highest = pairs.groupBy("b").agg(F.max("links").alias("highest"))
    return pairs.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("highest")).alias("best"))


def aligned_documents(documents: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
                      text_column: str = "text", broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """One row per document: its id, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    n_best counts the links whose id pair is the most frequent of its second id in the
    whole corpus, ties included; count_sum adds up the corpus-wide counts of all links.
    A text that is null or empty, or that either tokenizer can't spell again byte for
    byte, has no tokens: zeros and an empty groups_sha256.  Repeated rows each have their
    own row.  Other columns are ignored.

    Up to ``broadcast_pairs`` pair counts (17 bytes each) are sent to all tasks; beyond
    that, the pairs of each document are joined with them.
    """
    counts = stored(pair_counts(documents, byte_file, piece_file, text_column), "pair-counts")
    small = counts.count() <= broadcast_pairs
    known = None
    if small:
        rows = counts.toArrow()
        key = (rows["a"].to_numpy().astype(np.int64) << 32) | rows["b"].to_numpy()
        order = np.argsort(key)
        known = documents.sparkSession.sparkContext.broadcast(
            (key[order], rows["links"].to_numpy()[order], rows["best"].to_numpy()[order]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for chunk, index, held, aligned, fits in aligner.chunks(batch.column(1)):
                columns = {"id": batch.column(0).slice(chunk.first, len(chunk))}
                columns |= {name: sums(aligned.counts[name][index], held) * fits for name in COUNTS}
                groups = joined(aligned.groups.take(pa.array(index)), held, ";")
                columns["groups_sha256"] = [hashlib.sha256(one.as_buffer()).hexdigest() if there else ""
                                            for one, there in zip(groups, fits & (held > 0))]
                if known is not None:
                    words = aligned.links["word"].to_numpy()
                    pair = (aligned.links["a"].to_numpy().astype(np.int64) << 32) | aligned.links["b"].to_numpy()
                    place = np.minimum(np.searchsorted(known.value[0], pair), max(len(known.value[0]) - 1, 0))
                    size = np.bincount(words, minlength=len(aligned.fits))
                    for name, value in (("n_best", known.value[2]), ("count_sum", known.value[1])):
                        per_word = sums(value[place].astype(np.int64) if len(value) else np.zeros(0, np.int64), size)
                        columns[name] = sums(per_word[index], held) * fits
                else:
                    cuts = np.cumsum(held)
                    columns["pairs"] = pa.array([linked_pairs(index[end - size:end] if fit else index[:0], aligned).to_pylist()
                                                 for end, size, fit in zip(cuts, held, fits)], PAIRS)
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    rows = documents.select(F.col(id_column).alias("id"), text_column).mapInArrow(
        describe, schema + (", n_best long, count_sum long" if small else ", pairs array<struct<a:int,b:int,links:long>>"))
    if not small:
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "document-pairs")
        own = rows.select("row", F.inline("pairs")).withColumnRenamed("links", "times").join(counts, ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("links")).alias("count_sum"))
        rows = rows.drop("pairs").join(own, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
    return rows.withColumnRenamed("id", id_column)


PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())]))
