"""Token ids of whole texts with a tokenizer file, remembering words within a task."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

TEXT_BYTES = 4 << 20
JOINED_WORDS = 200
ENCODED_CHARACTERS = 1 << 17
PROBES = ("Niño", "THE", "größe", "Été", "a", "ing")
CLOSED_WORD = r"""([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!"#$%&)*,.:;?]+)([\t-\r ]|$)"""
NOT_LATIN = r"[^\x00-\x{24F}]|İ"


def binary_values(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values are the consecutive pieces of ``data`` that close at ``ends``."""
    offsets = np.concatenate((np.zeros(1, np.int64), ends * data.itemsize))
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encoded(tokenizer: Tokenizer, texts: Sequence[str], kind: np.dtype, most: int = ENCODED_CHARACTERS) -> Iterator[np.ndarray]:
    """The ids of each text; about ``most`` characters are encoded at a time, as an encoding is far larger than its ids."""
    first, size = 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= most or last == len(texts):
            for one in tokenizer.encode_batch_fast(texts[first:last], add_special_tokens=False):
                yield np.array(one.ids, kind)
            first, size = last, 0


class TextEncoder:
    """Encodes texts to little-endian id arrays, each closed by an end id.

    A tokenizer that drops white space treats every word on its own, so each
    distinct word of a column is encoded once and its ids are reused; other tokenizers
    get the whole text.  Where the vocabulary marks word ends, texts are lower-cased
    (A-Z) and punctuation is cut off the ends of words first, which leaves fewer
    distinct words, and plain words of Latin letters are encoded many at a time by the
    same model without its normalizer, which gives the same ids several times faster.
    The words of one column are remembered for the next, and no longer.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        self.by_word = self.ids(["a, b \n c"]) == [b"".join(self.ids(["a", ",", "b", "c"]))]
        self.words, self.known = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.plain = self.without_normalizer() if self.by_word else None

    def without_normalizer(self) -> Tokenizer | None:
        """The bare model for lower-case words separated by blanks, if it agrees with the tokenizer."""
        word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not word_end:
            return None
        plain = Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith(word_end)]] = True
        found = plain.encode_batch_fast([word.lower() for word in PROBES], add_special_tokens=False)
        same = ([np.array(one.ids, self.kind).tobytes() for one in found] == self.ids(PROBES)
                and self.ids(['The END.,"', "Été?*"]) == [b"".join(self.ids(one)) for one in (["the", "end", '.,"'], ["été", "?*"])])
        return plain if same else None

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        return [ids.tobytes() for ids in encoded(self.tokenizer, texts, self.kind)]

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text, with the end id; null counts as empty."""
        texts = column.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return [ids + self.end for ids in self.ids(texts.to_pylist())]
        if self.plain:
            texts = pc.ascii_lower(pc.replace_substring_regex(texts, CLOSED_WORD, r"\1 \2\3"))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        found = self.words_ids(words.dictionary).take(words.indices)
        _, ends, data = found.buffers()
        ends, data = np.frombuffer(ends, np.int64), data.to_pybytes() if data else b""
        offsets = split.offsets.to_numpy()
        cuts = ends[offsets - offsets[0]].tolist()
        return [data[a:b] + self.end for a, b in zip(cuts, cuts[1:])]

    def words_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, one binary value each."""
        place = pc.index_in(words, value_set=self.words)
        missing = place.is_null()
        simple = pc.and_(missing, self.simple(words))
        parts, held = [self.known], len(self.known)
        place = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for chosen, encode in ((simple, self.joined_ids), (pc.and_not(missing, simple), self.single_ids)):
            parts.append(encode(words.filter(chosen)))
            rows = np.flatnonzero(chosen.to_numpy(zero_copy_only=False))
            place[rows] = held + np.arange(len(rows))
            held += len(rows)
        self.words, self.known = words, pa.concat_arrays(parts).take(pa.array(place))
        return self.known

    def simple(self, words: pa.Array) -> pa.Array:
        """True for the words that the bare model encodes alike."""
        if not self.plain:
            return pa.repeat(False, len(words))
        return pc.and_not(pc.utf8_is_alpha(words), pc.match_substring_regex(words, NOT_LATIN))

    def single_ids(self, words: pa.Array) -> pa.Array:
        return pa.array(self.ids(words.to_pylist()), pa.large_binary())

    def joined_ids(self, words: pa.Array) -> pa.Array:
        """Encode words of Latin letters in lower case, joined by blanks, and cut the ids where words close."""
        if not len(words):
            return pa.array([], pa.large_binary())
        firsts = pa.array([*range(0, len(words), JOINED_WORDS), len(words)], pa.int64())
        texts = pc.binary_join(pa.LargeListArray.from_arrays(firsts, pc.utf8_lower(words)), pa.scalar(" ", pa.large_string()))
        ids = np.concatenate(list(encoded(self.plain, texts.to_pylist(), self.kind)))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary does not close every word with a token of its own")
        return binary_values(ids, ends)
