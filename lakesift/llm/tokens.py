"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lakesift.llm.batches import iter_chunk_slices

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_STEP = 256
# Latin, Greek and Cyrillic letters that remain a single character after normalization and lowercasing.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įĲ-ɏΑ-ΡΣ-ωЀ-џ]"
_LETTERS = re.findall(_LETTER, "".join(map(chr, range(0x500))))
# Limit the input per call, since the library uses a few hundred bytes of memory per token.
_TEXT_BYTES_PER_CALL = 256 * 1024


class EncodedBatch(NamedTuple):
    """A batch of document ids, their concatenated token ids, and each document's offsets into the token ids."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id.

    ``by_word`` requires a case-insensitive tokenizer that drops whitespace and never uses context across it.
    Each worker then caches the encoding of every distinct word, which produces the same ids many times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> Self:
        """Load a tokenizer's JSON file on the driver. Executors do not need access to the file."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_word and not WordEncoder(_load_tokenizer(definition)).suits_tokenizer():
            raise ValueError(
                f"The tokenizer in {path} heeds case or white space, so it cannot work by word."
            )
        return cls(definition, end_id, by_word)

    def encoder(
        self, spark: SparkSession
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Return a function that encodes a task's ``(doc_id, text)`` batches in chunks."""
        # Python workers reuse broadcast values across tasks, so an encoder cached in one is reused too.
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        encoder_cls = WordEncoder if self.by_word else TextEncoder
        end_id = self.end_id

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            encoder = broadcast_state.value.pop("encoder", None) or encoder_cls(
                _load_tokenizer(broadcast_state.value["definition"])
            )
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    ids, offsets = encoder.encode(batch["text"][chunk])
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    yield EncodedBatch(
                        batch["doc_id"][chunk],
                        terminated_ids,
                        offsets + np.arange(len(offsets)),
                    )
            broadcast_state.value["encoder"] = encoder

        return encode


class TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        encoded = [
            np.array(encoding.ids, ID_TYPE)
            for chunk in iter_chunk_slices(texts, _TEXT_BYTES_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])


class WordEncoder:
    """Encoder that caches token ids per word, sharing entries across case and trailing punctuation variants."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = WORD_CACHE_SIZE):
        self.tokenizer = tokenizer
        self.capacity = capacity
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._closing = "".join(
            char for char in string.punctuation if char not in "".join(self._added)
        )
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }

    def suits_tokenizer(self) -> bool:
        """Check that this encoder matches the tokenizer on letters, punctuation, whitespace and added tokens."""
        suffixed_words = [f"{letter}." for letter in _LETTERS] + [
            f"Ab{suffix}" for suffix in [*self._closing, *self._added]
        ]
        probe = " \n\t".join(["", "".join(_LETTERS), *suffixed_words, ""])
        ids, _ = self.encode(pa.array([probe]))
        return (
            ids.tolist() == self.tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        part_ids = self._look_up(self._halves(words.dictionary))
        token_ids = pa.ListArray.from_arrays(
            part_ids.offsets[::2], part_ids.values
        ).take(words.indices)
        return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
            word_lists.offsets.to_numpy()
        ].astype(np.int64)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _halves(self, words: pa.Array) -> pa.Array:
        """Split each alphabetic word into (letters, trailing punctuation), and any other word into (word, "")."""
        is_alphabetic = pc.match_substring_regex(
            words, f"^{_LETTER}+[{re.escape(self._closing)}]*$"
        )
        words = pc.if_else(is_alphabetic, pc.ascii_lower(words), words)
        stripped_words = pc.if_else(
            is_alphabetic, pc.ascii_rtrim(words, self._closing), words
        )
        _, offsets, data = words.buffers()
        part_offsets = np.repeat(np.frombuffer(offsets, np.int32, len(words) + 1), 2)[
            :-1
        ]
        part_offsets[1::2] += pc.binary_length(stripped_words).to_numpy()
        return pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(part_offsets), data
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._known) > self.capacity:
            # Frequent words are cached early, so keep the older half and evict the rest.
            self._known, self._known_ids = (
                self._known[: self.capacity // 2],
                self._known_ids[: self.capacity // 2],
            )
        requested = words.dictionary_encode()
        # Arrow rebuilds the hash table on every call, so use the smaller array as the value set.
        matches = (
            pc.index_in(self._known, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        chunks = (
            misses[start : start + _WORDS_PER_STEP]
            for start in range(0, len(misses), _WORDS_PER_STEP)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, chunks)]
        )
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_indices[requested.indices])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing alphabetic ones directly to the tokenizer's model to save two thirds of the time."""
        is_alphabetic = re.compile(f"{_LETTER}+").fullmatch
        tokenize = self.tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if is_alphabetic(word)
                else self.tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
