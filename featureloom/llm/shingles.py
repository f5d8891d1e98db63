"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    find_words,
    read_prefix_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
)

BATCH_BYTES = 1 << 18


def shingle_sets(texts: Sequence[bytes], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, along with per-text offsets.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than `n_words`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    data = b" ".join([*texts, b" " * 8]).lower()
    starts, lengths = find_words(data)
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    word_counts = np.diff(np.searchsorted(starts, text_starts))

    # Zero-pad texts that are shorter than one shingle.
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, n_words), 0)
    word_offsets = lengths_to_offsets(padded_counts)
    word_hashes = np.zeros(word_offsets[-1] + n_words, np.uint64)
    word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = _word_hashes(
        data, starts, lengths
    )
    hashes = word_hashes
    for shift in range(1, n_words):
        hashes = mix64(hashes[:-1]) + word_hashes[shift:]

    shingle_counts = np.maximum(padded_counts - n_words + 1, 0)
    shingles = mix64(hashes.take(concat_ranges(word_offsets[:-1], shingle_counts)))
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end."""

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(read_prefix_bytes(data, starts, remaining))
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def shingle_set(text: Column, n_words: int) -> Column:
    """Return an array of distinct shingle hashes for a non-null binary text column."""

    @arrow_udf("array<long>")
    def shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": column}) for column in columns)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            hashes, offsets = shingle_sets(batch["text"].to_pylist(), n_words)
            yield to_list_array(hashes.view(np.int64), offsets)

    return shingles(text)
