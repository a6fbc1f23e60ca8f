"""Sentence splitting and word tokenization within a task, processing each distinct word once."""

import re
from collections.abc import Callable, Iterable, Sequence
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paysieve.llm.batches import binary_array, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"
TOKEN_ID = np.dtype("<u4")

# Matches a newline, a full-width terminator, or [.!?] followed by optional closing punctuation and
# whitespace. It starts with a single character class so the search skips quickly to each candidate.
_SENTENCE_END = re.compile(r"""([.!?。！？\n](?:(?<![.!?])|["')\]”’»]*+(?=\s))\s*)""")


def split_sentences(text: str | None) -> list[str]:
    """Split a text into sentences, keeping trailing whitespace so that joining them restores it."""
    parts = _SENTENCE_END.split(text or "")
    sentences = list(map(add, parts[::2], parts[1::2]))
    return [*sentences, parts[-1]] if parts[-1] else sentences


def as_bytes(values: pa.Array) -> list[bytes | None]:
    """Convert to a list of bytes. Several times faster than ``to_pylist``, which boxes values."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str | None]:
    """Decode a batch of texts, replacing invalid UTF-8 with U+FFFD."""
    return [
        text if text is None else text.decode(errors="replace")
        for text in as_bytes(texts)
    ]


def to_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built array without nulls."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts as a flat array, and each text's offsets into that array."""
    non_null_texts = texts.cast(pa.binary()).fill_null(b"")
    data, text_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(non_null_texts, b"", separators[:1])
    )
    in_word = np.isin(np.arange(256), list(separators), invert=True).take(data)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    words = binary_array(data[in_word], sizes_to_offsets(ends - starts))
    return words, np.searchsorted(starts, text_offsets)


def hash_values(values: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(values)), np.uint64, len(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordEncoder:
    """Caching token id encoder for tokenizers that encode each word independently.

    Most words in a corpus are repeats, so their token ids are cached. The cache uses arrays, which
    take a quarter of the memory of a dict. When it exceeds ``capacity`` bytes of words, the newer
    half is evicted, since frequent words tend to be cached early. ``encode_words`` returns the
    flattened token ids of uncached words and the token count of each word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], tuple[Iterable[int], Sequence[int]]],
        capacity: int = 8 * 2**20,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())
        # Sorted word hashes, and the cache index of the word for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)

    def encode(self, words: pa.BinaryArray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return each text's token ids, given the flattened words and per-text ``offsets``."""
        encoded = words.dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        data, word_offsets = to_bytes_and_offsets(
            self._ids.take(cache_indices).take(encoded.indices)
        )
        self._make_room()
        return np.split(
            data.view(TOKEN_ID), word_offsets[offsets[1:-1]] // TOKEN_ID.itemsize
        )

    def _learn(self, distinct_words: pa.BinaryArray) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        hashes = hash_values(distinct_words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        distinct_words = distinct_words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        cache_indices = np.zeros(len(order), np.int32)
        is_new = np.ones(len(order), bool)
        if len(self._words):
            cache_indices = self._numbers.take(positions, mode="clip")
            is_new = np.asarray(
                pc.not_equal(self._words.take(cache_indices), distinct_words)
            )

        if len(new_words := distinct_words.filter(is_new)):
            token_ids, token_counts = self._encode_words(as_bytes(new_words))
            packed_ids = binary_array(
                np.fromiter(token_ids, TOKEN_ID), sizes_to_offsets(token_counts)
            )
            cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
            self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
            self._numbers = np.insert(
                self._numbers, positions[is_new], cache_indices[is_new]
            )
            self._words = pa.concat_arrays(
                [self._words, new_words], pa.system_memory_pool()
            )
            self._ids = pa.concat_arrays(
                [self._ids, packed_ids], pa.system_memory_pool()
            )
        return cache_indices[np.argsort(order)]

    def _make_room(self) -> None:
        data, offsets = to_bytes_and_offsets(self._words)
        if len(data) > self._capacity:
            keep_count = np.searchsorted(offsets, self._capacity // 2, "right") - 1
            keep_mask = self._numbers < keep_count
            self._hashes, self._numbers = (
                self._hashes[keep_mask],
                self._numbers[keep_mask],
            )
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
