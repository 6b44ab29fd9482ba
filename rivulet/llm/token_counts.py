"""Word-piece counts by greedy longest match, read off an automaton in one pass over each word."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD_END = 256
REMEMBERED_WORDS = 1_000_000


def byte_pieces(vocabulary: Iterable[str], word_end: str = "</w>") -> list[tuple[int, ...]]:
    """Vocabulary entries as byte sequences; one that closes a word ends in WORD_END.

    Entries for the inside of a word may also stand at its end, so a vocabulary with
    all single bytes can spell every word.

    Byte-level vocabularies spell printable bytes as themselves and the others, in
    order, as the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [value for value in range(256) if value not in plain]
    spelled = {chr(value): value for value in plain} | {chr(256 + i): value for i, value in enumerate(others)}
    pieces = []
    for entry in vocabulary:
        body = entry.removesuffix(word_end)
        if all(letter in spelled for letter in body):
            pieces.append((*(spelled[letter] for letter in body), *([WORD_END] if body != entry else [])))
    closing = {(*piece, WORD_END) for piece in pieces if piece and piece[-1] != WORD_END}
    return [piece for piece in {*pieces, *closing} if piece]


class PieceCounter:
    """A trie of the vocabulary whose failure links also say how many pieces they complete.

    When no entry continues the letters read since the last finished piece, the
    greedy pieces among them are fixed.  Their number is stored with the link to
    the state of what remains, so a word is counted in linear time and no piece
    is ever built.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            state = 0
            for letter in piece:
                if letter not in self.next[state]:
                    self.next[state][letter] = len(self.next)
                    self.next.append({})
                    final.append(False)
                state = self.next[state][letter]
            final[state] = True
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, state in self.next[parent].items():
                queue.append(state)
                if final[state]:
                    self.link[state], self.popped[state] = 0, 1
                    continue
                fallen, count = self.link[parent], self.popped[parent]
                while fallen >= 0 and letter not in self.next[fallen]:
                    count, fallen = count + self.popped[fallen], self.link[fallen]
                if fallen >= 0:
                    self.link[state], self.popped[state] = self.next[fallen][letter], count

    def count(self, word: bytes) -> int:
        """The number of greedy pieces of a word; one if the vocabulary can't spell it."""
        state = pieces = 0
        for letter in (*word, WORD_END):
            while letter not in self.next[state]:
                pieces += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return 1
            state = self.next[state][letter]
        while state > 0:
            pieces += self.popped[state]
            state = self.link[state]
        return pieces if state == 0 else 1


def token_counts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per document: doc_id, n_words and n_tokens of its whole text.

    ``vocabulary_file`` is a tokenizer file with a byte-level vocabulary that marks
    word ends.  Words are separated by ASCII white space and lower-cased (A-Z), as
    the vocabulary is.  Null and empty texts have no words and no tokens; repeated
    rows give repeated results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(vocabulary_file, encoding="utf-8") as file:
            counter = PieceCounter(byte_pieces(json.load(file)["model"]["vocab"]))
        known: dict[bytes, int] = {}
        for batch in batches:
            totals = np.zeros((2, len(batch)), np.int64)
            for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = text.lower().split() if text else []
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(word)
                totals[:, row] = len(words), sum(map(known.__getitem__, words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, totals)],
                                             ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
