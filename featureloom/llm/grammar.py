"""Re-Pair grammar compression for id sequences, with random-access decoding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

# A rule stores two symbols and a length, so it needs at least four occurrences to save space.
MIN_COUNT = 4
# Each pass replaces the pairs whose count is within this factor of the most frequent pair's.
_SPAN = 64
# Stop once a pass would shorten the sequence by no more than this fraction.
_MIN_SAVING = 0.01


@dataclass(frozen=True)
class Grammar:
    """Re-Pair grammar. Symbol s is the terminal `alphabet[s]`, or else a rule of two earlier symbols.

    `lengths` holds the expanded length of each rule, and `sequence` the compressed symbol sequence.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.lengths.astype(np.int64)]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes.take(self.sequence))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the symbols that cover that range."""
        stop = len(self) if stop is None else min(stop, len(self))
        first_idx = np.searchsorted(self._offsets, start, "right") - 1
        symbols = self.sequence[first_idx : np.searchsorted(self._offsets, stop)]
        is_used = np.bincount(symbols, minlength=len(self._sizes)) > 0
        offsets = lengths_to_offsets(self._sizes * is_used).take(symbols)
        ids = self._expand(np.flatnonzero(is_used)).take(
            concat_ranges(offsets, self._sizes.take(symbols))
        )
        return ids[start - self._offsets[first_idx] :][: max(stop - start, 0)]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(self._sizes[symbols])
        ids = np.empty(offsets[-1], np.uint32)
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            rules = symbols[~is_terminal].astype(np.int64) - len(self.alphabet)
            positions = positions[~is_terminal]
            symbols = np.concatenate([self.left[rules], self.right[rules]])
            positions = np.concatenate(
                [positions, positions + self._sizes[self.left[rules]]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent adjacent pairs with new symbols.

    Pairs are replaced in batches, so a few vectorized passes suffice instead of one per rule.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
    sizes = np.ones(len(alphabet), np.int64)
    pairs = [np.empty((2, 0), np.uint32)]
    while len(sequence) > MIN_COUNT:
        positions, pair_ids = _frequent_pairs(sequence, len(sizes))
        if len(positions) <= _MIN_SAVING * len(sequence):
            break
        sample_positions = np.full(pair_ids.max() + 1, -1)
        sample_positions[pair_ids] = positions
        new_symbols = np.cumsum(sample_positions >= 0) + (len(sizes) - 1)
        sample_positions = sample_positions[sample_positions >= 0]
        pairs.append(
            np.stack([sequence[sample_positions], sequence[sample_positions + 1]])
        )
        sizes = np.concatenate([sizes, sizes[pairs[-1]].sum(axis=0)])

        sequence[positions] = new_symbols.take(pair_ids)
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.take(np.flatnonzero(keep_mask))
    return Grammar(alphabet, *np.hstack(pairs), sizes[len(alphabet) :], sequence)


def _frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ids of non-overlapping frequent pairs. Equal pairs share an id."""
    code_dtype = np.uint32 if n_symbols < 1 << 16 else np.uint64
    codes = sequence[:-1].astype(code_dtype, copy=False) * code_dtype(n_symbols)
    codes += sequence[1:]
    sorted_codes = np.sort(codes)
    starts = np.flatnonzero(run_start_mask(sorted_codes))
    counts = np.diff(starts, append=len(sorted_codes))
    frequent = np.flatnonzero(counts >= max(MIN_COUNT, counts.max() // _SPAN))
    ranked_codes = sorted_codes[
        starts[frequent[np.argsort(counts[frequent], kind="stable")]]
    ]
    ranks = _lookup_ranks(codes, ranked_codes)

    # Resolve overlaps by keeping the more frequent pair, or alternate pairs in a run of one symbol.
    outranks_next = ranks[:-1] > ranks[1:]
    outranks_next[::2] |= ranks[:-1:2] == ranks[1::2]
    selected = ranks > 0
    selected[:-1] &= outranks_next
    selected[1:] &= ~outranks_next
    positions = np.flatnonzero(selected)
    pair_ids = ranks.take(positions)
    keep_indices = np.flatnonzero((np.bincount(pair_ids) >= MIN_COUNT).take(pair_ids))
    return positions.take(keep_indices), pair_ids.take(keep_indices)


def _lookup_ranks(codes: np.ndarray, ranked_codes: np.ndarray) -> np.ndarray:
    """Return each code's one-based index in `ranked_codes`, or 0, using a hash table without probing.

    On a hash collision, the less frequent pair is treated as absent and deferred to a later pass.
    """
    table_bits = len(ranked_codes).bit_length() + 3
    code_bits = 8 * codes.itemsize
    multiplier = codes.dtype.type(int(GOLDEN_GAMMA) >> (64 - code_bits))
    table = np.zeros(1 << table_bits, np.int32)
    rank_values = np.arange(1, len(ranked_codes) + 1, dtype=np.int32)
    np.maximum.at(
        table, ranked_codes * multiplier >> (code_bits - table_bits), rank_values
    )
    slots = codes * multiplier
    slots >>= code_bits - table_bits
    ranks = table.take(slots.astype(np.intp))
    ranks *= np.insert(ranked_codes, 0, 0).take(ranks) == codes
    return ranks
