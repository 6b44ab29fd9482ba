"""Quality rules: text statistics per document and an n-gram classifier with fixed thresholds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm.batches import (WORD_BYTES, TextChunk, byte_table, covered, repeated,
                                 text_chunks, windows)
from rivulet.llm.ngram_model import SAMPLE_BYTES, SAMPLE_ROWS, fitted_models

SYMBOLS = byte_table(b"#*$%&|<>")
LINE_BYTES = ~byte_table(b"\n")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_lines(chunk: TextChunk) -> np.ndarray:
    """Per document, the lines with a word that equal an earlier line."""
    begins, ends = chunk.runs(LINE_BYTES)
    words = np.concatenate(([0], np.cumsum(WORD_BYTES[chunk.data])))
    filled = words[ends] > words[begins]
    begins, ends = begins[filled], ends[filled]
    owner, lines = chunk.document_of(begins), chunk.hashes(begins, ends)
    order = np.lexsort((lines, owner))
    owner, lines = owner[order], lines[order]
    again = (owner[1:] == owner[:-1]) & (lines[1:] == lines[:-1])
    return np.bincount(owner[1:][again], minlength=len(chunk))


def text_counts(chunk: TextChunk, window: int = 5) -> tuple[np.ndarray, ...]:
    """The arrays named in COUNTS, one entry per document of the chunk."""
    begins, ends = chunk.runs(WORD_BYTES)
    owner = chunk.document_of(begins)
    words = np.bincount(owner, minlength=len(chunk))
    letters = chunk.per_document(WORD_BYTES[chunk.data] & ((chunk.data & 0xC0) != 0x80))
    grams, first = windows(chunk.hashes(begins, ends), owner, window)
    twice = first[repeated(grams + owner[first].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))]
    inside = covered(twice, twice + window, len(begins))
    return (words, letters, chunk.per_document(SYMBOLS[chunk.data]), repeated_lines(chunk),
            np.bincount(owner[inside], minlength=len(chunk)))


def quality_verdicts(documents: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES,
                     least_words: int = 10, most_repeated_percent: int = 20,
                     most_low_quality: float = 0.5, most_toxic: float = 0.5) -> DataFrame:
    """One row per document: its text counts, both classifier probabilities and the verdict.

    ``documents`` needs doc_id and text, ``labels`` doc_id, quality (1 good, 0 poor)
    and toxic (0 or 1).  A word is a run of characters other than the six ASCII
    white-space characters.  A document fails the base rules with fewer than
    ``least_words`` words, or with more than ``most_repeated_percent`` of its words
    inside five-word runs that it repeats.  It is kept if it passes them and both
    probabilities stay under their thresholds.

    The classifier is fitted on at most ``sample_rows`` labelled texts, which hold about
    ``sample_bytes`` together; null labels are left out, and without labels of both kinds it returns their overall share.
    Null and empty texts have no words and fail.  Repeated rows give repeated results.
    """
    models = fitted_models(documents, labels, sample_rows, sample_bytes)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            parts = [text_counts(chunk) for chunk in text_chunks(texts)]
            counts = [np.concatenate(part).astype(np.int64) for part in zip(*parts)] or [np.zeros(0, np.int64)] * 5
            failed = (counts[0] < least_words) | (100 * counts[4] > most_repeated_percent * counts[0])
            poor, toxic = (model.probability(texts) for model in models)
            kept = ~failed & (poor < most_low_quality) & (toxic < most_toxic)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (*counts, failed, poor, toxic, kept))],
                ["doc_id", *COUNTS, "base_failed", "low_quality", "toxic", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, "
               "low_quality double, toxic double, kept boolean")
