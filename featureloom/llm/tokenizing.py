"""Tokenization with the `tokenizers` library, with a cache to avoid re-encoding repeated words."""

from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_1,
    find_words,
    read_prefix_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The most common trailing punctuation, stripped from a word before the cache lookup.
_PUNCTUATION = ".,"
_WORDS_PER_STRING = 200
# A cache key packs the word's bytes and its length into two 64-bit integers.
_MAX_WORD_BYTES = 15


def encode_texts(
    tokenizer: Tokenizer, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    strings = [text.decode(errors="replace") for text in texts]
    id_lists = [
        enc.ids
        for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    counts = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, counts.sum()), counts


class WordEncoder:
    """A cached equivalent of `encode_texts` for tokenizers with an end-of-word suffix.

    These tokenizers drop whitespace and split letters from punctuation, so a word's token ids do
    not depend on its context. Recent words are cached in a fixed-size hash table, where a slot
    collision evicts the existing entry. Keys are compared exactly, so caching never changes the
    output.
    """

    def __init__(self, tokenizer: Tokenizer, slot_bits: int = 22):
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "Only a tokenizer that marks the ends of words can encode by word"
            )
        self._tokenizer = tokenizer
        self._shift = np.uint64(64 - slot_bits)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._mark_ids = np.full(256, -1)
        self._mark_ids[list(_PUNCTUATION.encode())] = [
            vocabulary[char + suffix] for char in _PUNCTUATION
        ]
        # Each slot stores both halves of the key and the span of the word's token ids in the pool.
        self._table = np.zeros((1 << slot_bits, 3), np.uint64)
        self._pool = np.empty(4 << slot_bits, np.uint32)
        self._used = 0

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b" ".join([*texts, b" " * 16])
        byte_values, (starts, lengths) = np.frombuffer(data, np.uint8), find_words(data)
        last_byte_idx = starts + lengths - 1
        punct_ids = self._mark_ids.take(byte_values.take(last_byte_idx))
        punctuated = np.flatnonzero(punct_ids >= 0)
        punctuated = punctuated[
            (byte_values[last_byte_idx[punctuated] - 1] | 0x20) - np.uint8(ord("a"))
            < 26
        ]
        lengths[punctuated] -= 1

        spans = self._look_up(data, starts, lengths)
        counts = spans & 0xFFFFFFFF
        counts[punctuated] += 1
        ids = self._pool.take(concat_ranges(spans >> 32, counts), mode="clip")
        offsets = lengths_to_offsets(counts)
        ids[offsets[punctuated + 1] - 1] = punct_ids[punctuated]
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return ids, np.diff(offsets[np.searchsorted(starts, text_starts)])

    def _look_up(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the span of each word's token ids in the pool, as `(start << 32) + length`."""
        if self._used > len(self._pool) * 3 // 4:
            self._table[:], self._used = 0, 0
        key_low = read_prefix_bytes(data, starts, lengths)
        key_high = read_prefix_bytes(data, starts + 8, np.minimum(lengths - 8, 7))
        key_high |= np.minimum(lengths, 255).view(np.uint64) << np.uint64(56)
        hashes = (
            ((key_low ^ (key_low >> np.uint64(32))) * MIX_1) ^ key_high
        ) * GOLDEN_GAMMA
        slots = (hashes >> self._shift).view(np.int64)

        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )
        new_spans = self._learn(data, starts[misses], lengths[misses]).view(np.uint64)
        entries[misses] = np.column_stack(
            [key_low[misses], key_high[misses], new_spans]
        )
        cacheable = misses[lengths[misses] <= _MAX_WORD_BYTES]
        self._table[slots[cacheable]] = entries[cacheable]
        return entries[:, 2].astype(np.int64)

    def _learn(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Encode each distinct word once into the pool and return a span per input word."""
        word_bytes = np.frombuffer(data, np.uint8).take(concat_ranges(starts, lengths))
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(word_bytes),
        ]
        dict_array = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        is_alpha = np.array(
            [word.decode(errors="replace").isalpha() for word in words], bool
        )
        spans = np.empty(len(words), np.int64)
        spans[is_alpha] = self._keep(*self._encode_plain(words[is_alpha]))
        spans[~is_alpha] = self._keep(*encode_texts(self._tokenizer, words[~is_alpha]))
        return spans[dict_array.indices.to_numpy()]

    def _encode_plain(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in space-joined batches.

        Falls back to encoding them separately unless there is one end-of-word token per word.
        """
        joined = [b" ".join(batch) for batch in batched(words, _WORDS_PER_STRING)]
        ids, _ = encode_texts(self._tokenizer, joined)
        if len(word_ends := np.flatnonzero(self._ends_word[ids])) != len(words):
            return encode_texts(self._tokenizer, words)
        return ids, np.diff(word_ends, prepend=-1)

    def _keep(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = ids, offsets[-1]
        return (offsets[:-1] << 32) + counts
