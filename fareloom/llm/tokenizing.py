"""Tokenize Arrow batches with a ``tokenizers`` tokenizer, caching the tokens of each distinct word.

The tokenizer must not emit tokens that span a word and the following whitespace or punctuation, or treat the start of
a text specially. Byte-level BPE with the standard split pattern and BPE with end-of-word suffixes both qualify. Texts
can then be split at these boundaries, and previously seen words are served from the cache.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareloom.llm.arrays import (
    to_binary_array,
    slice_by_size,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

REMEMBERED_BYTES = 12 << 20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = list(b".,;:!?")
# Latin, Greek and Cyrillic, whose letters never combine with each other.
_SIMPLE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_UNCACHED_BYTES_PER_BATCH = 1 << 14
_VALIDATION_TEXT = "One of the  two's\n\nlines, é 12 \tend "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON definition, with padding and truncation disabled.

    Raises ``ValueError`` if encoding the validation text word by word gives different ids than encoding it whole.
    """
    definition = json.dumps(
        json.loads(Path(path).read_text("utf-8"))
        | {"padding": None, "truncation": None}
    )
    encoder = CachingWordEncoder(definition)
    expected_ids = encoder.tokenizer.encode(
        _VALIDATION_TEXT, add_special_tokens=False
    ).ids
    if encoder.encode(pa.array([_VALIDATION_TEXT])).ids.tolist() != expected_ids:
        raise ValueError(
            f"the tokenizer in {path} does not encode words independently of each other"
        )
    return definition


def _build_char_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each simple letter to its normalized, pre-tokenized form.

    Normalization and pre-tokenization take three quarters of a tokenizer's time, and this table replaces both for words
    of simple letters. It is empty unless it matches their output on a test word of all letters, forward and reversed.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        f"{text.removeprefix(' ')}a".isalpha() for text in added_tokens
    ):
        return {}
    letters = {
        letter: pieces[0]
        for letter in _SIMPLE_LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    table = str.maketrans(letters | {" ": "".join(pre_tokenize(" a"))[:-1]})
    word = "".join([*letters, *reversed(letters)])
    return (
        table
        if all(
            pre_tokenize(sample) == [sample.translate(table)]
            for sample in (word, f" {word}")
        )
        else {}
    )


class Tokens(NamedTuple):
    """Token ids for a batch of texts, with optional start and exclusive end character offsets within each text."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None


class _WordIndex:
    """Maps words to insertion-order indices. Flat arrays use a quarter of the memory of a dict."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.int64)
        self._numbers = np.zeros(0, np.int32)

    @staticmethod
    def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = hashes.argsort()
        return hashes[order], order

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if not found. A hash collision counts as a miss."""
        indices = np.full(len(words), -1)
        if len(self.words):
            hashes, order = self._sorted_hashes(words)
            indices[order] = self._numbers.take(
                np.searchsorted(self._hashes, hashes), mode="clip"
            )
            indices[
                pc.not_equal(self.words.take(indices), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return indices

    def add(self, words: pa.Array) -> np.ndarray:
        start, (hashes, order) = len(self.words), self._sorted_hashes(words)
        insertion_points = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insertion_points, hashes)
        self._numbers = np.insert(self._numbers, insertion_points, start + order)
        self.words = pa.concat_arrays([self.words, words])
        return np.arange(start, len(self.words))

    def keep_first(self, count: int) -> None:
        mask = self._numbers < count
        self.words, self._hashes, self._numbers = (
            self.words[:count],
            self._hashes[mask],
            self._numbers[mask],
        )


class CachingWordEncoder:
    """A tokenizer with a per-word cache. Once the words exceed ``REMEMBERED_BYTES``, the newer, rarer half is evicted."""

    def __init__(self, definition: str, with_offsets: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self._with_offsets = with_offsets
        self._spellings = (
            {} if with_offsets else _build_char_translation_table(self.tokenizer)
        )
        letters = "".join(map(chr, self._spellings)).strip()
        self._simple_word = f"^ ?[{letters}]+$" if letters else "^$"
        self._known = _WordIndex()
        self._token_bounds, (self._ids, self._offsets) = np.zeros(
            1, np.int32
        ), np.zeros((2, 0), np.int32)

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode a column of non-null texts without adding special tokens."""
        data, text_bounds = to_bytes_and_offsets(texts)
        word_bounds = self._word_bounds(data, text_bounds)
        words = to_binary_array(data, word_bounds)
        first_words = np.searchsorted(word_bounds, text_bounds)
        cache_indices = self._look_up(words)
        counts = (
            self._token_bounds[cache_indices + 1] - self._token_bounds[cache_indices]
        )
        token_idx = concat_ranges(self._token_bounds[cache_indices], counts)
        ids = self._ids[token_idx]
        bounds = lengths_to_offsets(counts)[first_words]
        if not self._with_offsets:
            return Tokens(ids, bounds)
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.view(pa.string())).to_numpy()
        )
        word_starts = char_offsets[:-1] - np.repeat(
            char_offsets[first_words[:-1]], np.diff(first_words)
        )
        shift = np.repeat(word_starts.astype(np.int32), counts)
        return Tokens(
            ids,
            bounds,
            self._offsets[::2][token_idx] + shift,
            self._offsets[1::2][token_idx] + shift,
        )

    @staticmethod
    def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Split between texts, before a space or newline that ends a whitespace run, and between a-z and punctuation."""
        byte_values = np.arange(256)
        is_non_space = (byte_values > ord(" ")) & ~np.isin(
            byte_values, _MULTIBYTE_SPACE_LEAD_BYTES
        )
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punct_candidates = (
            np.flatnonzero((data[1:] > ord(" ")) & (data[1:] <= max(_PUNCTUATION))) + 1
        )
        punct_idx = punct_candidates[
            np.isin(byte_values, _PUNCTUATION)[data[punct_candidates]]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_idx] = is_non_space[data[space_idx + 1]]
        is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
            data[punct_idx - 1] <= ord("z")
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        if self._known.words.total_values_length > REMEMBERED_BYTES:
            self._forget_later_half()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._known.find(dict_encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        new_words = dict_encoded.dictionary.take(misses).cast(pa.string())
        is_simple = pc.match_substring_regex(new_words, self._simple_word).to_numpy(
            zero_copy_only=False
        )
        simple_first = np.concatenate([misses[is_simple], misses[~is_simple]])
        cache_indices[simple_first] = self._known.add(
            dict_encoded.dictionary.take(simple_first)
        )
        self._learn(new_words.filter(is_simple), new_words.filter(~is_simple))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget_later_half(self) -> None:
        cutoff = (
            np.searchsorted(
                to_bytes_and_offsets(self._known.words)[1],
                REMEMBERED_BYTES // 2,
                side="right",
            )
            - 1
        )
        self._known.keep_first(cutoff)
        self._token_bounds = self._token_bounds[: cutoff + 1]
        self._ids, self._offsets = (
            self._ids[: self._token_bounds[-1]],
            self._offsets[: 2 * self._token_bounds[-1]],
        )

    def _learn(self, simple_words: pa.Array, other_words: pa.Array) -> None:
        counts, ids, offsets = columns = (
            [self._token_bounds[-1:]],
            [self._ids],
            [self._offsets],
        )
        for words, encode_words in (
            (simple_words, self._encode_simple_words),
            (other_words, self._encode_words),
        ):
            for batch in slice_by_size(
                pc.binary_length(words).to_numpy(), _UNCACHED_BYTES_PER_BATCH
            ):
                for column, values in zip(
                    columns,
                    encode_words(words[batch].to_numpy(zero_copy_only=False).tolist()),
                ):
                    column.append(np.fromiter(values, np.int32))
        self._token_bounds = np.append(
            self._token_bounds[:-1], np.concatenate(counts).cumsum(dtype=np.int32)
        )
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _encode_words(self, words: list[str]) -> tuple:
        """Return per-word token counts, flattened token ids and, if enabled, token offsets within each word."""
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int32), minlength=len(words)
        )
        return (
            counts,
            encoding.ids,
            chain.from_iterable(encoding.offsets if self._with_offsets else ()),
        )

    def _encode_simple_words(self, words: list[str]) -> tuple:
        tokenize = self.tokenizer.model.tokenize
        tokens = [tokenize(word.translate(self._spellings)) for word in words]
        return (
            map(len, tokens),
            [token.id for word_tokens in tokens for token in word_tokens],
            (),
        )


def broadcast_encoder(
    spark: SparkSession, definition: str, with_offsets: bool = False
) -> Callable[[], CachingWordEncoder]:
    """Broadcast a tokenizer definition and return a function that gets the worker-local encoder.

    A Python worker retains a broadcast across the tasks of a stage, so the word cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> CachingWordEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingWordEncoder(
                broadcast.value["definition"], with_offsets
            )
        return broadcast.value["encoder"]

    return get_encoder
