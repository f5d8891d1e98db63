"""Toxicity classifier based on two zstandard compression dictionaries.

The gain of a window is its compressed size with the non-toxic dictionary minus its size with the
toxic one. Toxic text consists mostly of common words, which the default trainer would fill both
dictionaries with, letting noise outweigh the few informative differences. Instead, each dictionary
contains only the segments that are much more frequent in its class than in the other.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unaligned_view,
)

# Windows are short enough that zstandard leaves their literals raw, so only matches save bytes.
WINDOW, OVERLAP = 60, 12
MIN_MATCH = 6
MAX_DICTIONARY_BYTES = 1 << 16
# Minimum ratio of a segment's frequency in its own class to its frequency in the other.
MIN_CONTRAST = 16
CALIBRATION_FOLDS = 3

# Lowercases ASCII letters and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Sentinel byte that never occurs in normalized text.
_FILL_BYTE = 1
# zstandard stores a window uncompressed unless it shrinks enough; this padding ensures it does.
_PADDING = 24
_CONTEXT = 8
_SLICES = 8
_GAIN_THRESHOLDS = (1, 2, 3, 4, 6)


@dataclass(frozen=True)
class CompressionModel:
    """Scores a text by its densest span of hits, where a hit is `threshold` bytes of window gain."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 1
    weights: tuple[float, float, float] = (-4.0, 6.0, 0.0)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _extract_features(self.gains(texts), self.threshold) @ self.weights
        )

    def gains(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the per-window compression gains of each text. An empty text has one window."""
        if not texts:
            return []
        data, starts, lengths = _normalize_texts(texts, gap=WINDOW)
        stride = WINDOW - OVERLAP
        n_windows = np.maximum(lengths - 1 - OVERLAP, 0) // stride + 1
        starts = np.repeat(starts, n_windows) + stride * concat_ranges(0, n_windows)
        windows = np.full((len(starts), WINDOW + _PADDING), _FILL_BYTE, np.uint8)
        windows[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[
            starts
        ]
        gains = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        return np.split(gains, lengths_to_offsets(n_windows)[1:-1])


def _normalize_texts(
    texts: Sequence[bytes], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase, single-spaced words and return (buffer, starts, lengths).

    The buffer has `gap` fill bytes before, between and after the texts.
    """
    normalized = (b" " + text.translate(_NORMALIZATION_TABLE) + b" " for text in texts)
    data = np.frombuffer(
        (bytes([_FILL_BYTE]) * gap).join([b"", *normalized, b""]), np.uint8
    )
    data = data[(data != ord(" ")) | run_start_mask(data)]
    boundaries = np.flatnonzero(np.diff(data == _FILL_BYTE)) + 1
    return data, boundaries[::2], boundaries[1::2] - boundaries[::2]


def _compressed_sizes(windows: np.ndarray, dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=MIN_MATCH,
        window_log=max(len(dictionary).bit_length() + 1, 10),
        hash_log=14,
        chain_log=14,
        search_log=3,
    )
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dict_data, compression_params=params
    ).compress
    rows = windows.view(f"V{windows.shape[1]}").ravel().tolist()
    return np.fromiter(map(len, map(compress, rows)), np.int32, len(rows))


def _extract_features(gains: Sequence[np.ndarray], threshold: int) -> np.ndarray:
    """Return an intercept, the log score of the densest span of hits and the log length per text.

    The span score is a maximum subarray sum: each hit adds one and each window subtracts a small
    penalty. A toxic passage is thus detected in any amount of non-toxic text, while distant hits
    do not accumulate. Multiple hits per window keep clustered insults from being undercounted.
    """
    features = np.ones((len(gains), 3))
    for row, text_gains in zip(features, gains):
        hits = np.maximum(text_gains // threshold, 0)
        prefix_sums = np.cumsum(np.append(0.0, hits - 1 / 32))
        max_span_score = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
        row[1:] = math.log1p(max_span_score), math.log(len(text_gains))
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_compression_model(
    toxic: Sequence[bytes], non_toxic: Sequence[bytes]
) -> CompressionModel:
    """Train the dictionaries and calibrate the threshold and weights on out-of-fold gains.

    Without examples of both classes, the model gives every text the same low score.
    """
    model = _train_dictionaries(toxic, non_toxic)
    if min(len(toxic), len(non_toxic)) < CALIBRATION_FOLDS:
        return model
    gains, labels = [], []
    for fold in range(CALIBRATION_FOLDS):
        train_sets = (
            [text for i, text in enumerate(texts) if i % CALIBRATION_FOLDS != fold]
            for texts in (toxic, non_toxic)
        )
        fold_model = _train_dictionaries(*train_sets)
        for label, texts in enumerate((non_toxic, toxic)):
            gains += fold_model.gains(held_out := texts[fold::CALIBRATION_FOLDS])
            labels += [label] * len(held_out)
    fits = [
        (
            *_fit_weights(
                _extract_features(gains, threshold), np.array(labels), model.weights
            ),
            threshold,
        )
        for threshold in _GAIN_THRESHOLDS
    ]
    _, weights, threshold = min(fits)
    return replace(model, threshold=threshold, weights=weights)


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, prior: tuple
) -> tuple[float, tuple]:
    """Fit a logistic regression, L2-regularized towards `prior`, and return (loss, weights)."""

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights)
        return float(
            np.logaddexp(0, -margins).sum() + ((weights - prior) ** 2).sum() / 2
        )

    weights = np.array(prior)
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        newton_step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + weights - prior
        )
        weights = min(
            (weights - newton_step / 2**n_halvings for n_halvings in range(8)), key=loss
        )
    return loss(weights), tuple(weights.tolist())


class _ClassSample:
    """Training texts of one class, as byte n-grams of zstandard's minimum match length."""

    def __init__(self, texts: Sequence[bytes]):
        data, self._starts, lengths = _normalize_texts(texts, gap=2 * _CONTEXT)
        self.data = data.tobytes()
        self.size = int(lengths.sum())
        self._words = unaligned_view(self.data, "<u8")
        first_bytes = data[: 1 - MIN_MATCH]
        last_bytes = data[MIN_MATCH - 1 :]
        self._slices = (first_bytes + 3 * last_bytes) % _SLICES
        self._slices[(first_bytes == _FILL_BYTE) | (last_bytes == _FILL_BYTE)] = _SLICES

    def places(self, partition: int) -> np.ndarray:
        """Return the start offsets of a hash partition's n-grams. Equal n-grams share a partition."""
        return np.flatnonzero(self._slices == partition)

    def grams(self, offsets: np.ndarray) -> np.ndarray:
        return self._words[offsets] << np.uint64(64 - 8 * MIN_MATCH)

    def count(self, partition: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a partition's sorted distinct n-grams and the number of distinct contexts of each.

        Duplicated passages thus count once. Counts are capped at three times the document frequency.
        """
        ngrams = self.grams(offsets := self.places(partition))
        contexts = mix64(
            self._words[offsets - _CONTEXT] * GOLDEN_GAMMA
            + self._words[offsets + MIN_MATCH]
        )
        text_ids = np.searchsorted(self._starts, offsets, "right").astype(np.uint64)
        value_mask = np.uint64(2 ** (64 - 8 * MIN_MATCH) - 1)

        def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pairs = np.sort(ngrams | (values & value_mask))
            return np.unique(
                pairs[run_start_mask(pairs)] & ~value_mask, return_counts=True
            )

        (distinct, n_contexts), (_, n_texts) = count_distinct(contexts), count_distinct(
            text_ids
        )
        return distinct, np.minimum(n_contexts, 3 * n_texts)

    def dictionary(self, ngram_scores: dict[int, float]) -> bytes:
        """Build a dictionary covering the n-grams. Top segments go last, where matches cost least."""
        target_ngrams = pa.array(list(ngram_scores), pa.uint64())
        matched_offsets = [
            offsets[np.asarray(pc.is_in(self.grams(offsets), target_ngrams))]
            for offsets in map(self.places, range(_SLICES))
        ]
        offsets = np.sort(np.concatenate(matched_offsets))
        uncovered, segments = dict(ngram_scores), []
        for run in np.split(offsets, np.flatnonzero(np.diff(offsets) > 1) + 1):
            if score := sum(
                uncovered.pop(ngram, 0) for ngram in self.grams(run).tolist()
            ):
                segments.append((score, self.data[run[0] : run[-1] + MIN_MATCH]))
        content = b"\0".join(segment for _, segment in sorted(segments))
        return bytes(8) + content[-MAX_DICTIONARY_BYTES:] + bytes(8)


def _train_dictionaries(
    toxic: Sequence[bytes], non_toxic: Sequence[bytes]
) -> CompressionModel:
    samples = (_ClassSample(toxic), _ClassSample(non_toxic))
    ngram_scores = ({}, {})
    total_size = sum(sample.size for sample in samples)
    for partition in range(_SLICES if all(sample.size for sample in samples) else 0):
        counts = [sample.count(partition) for sample in samples]
        for target, other, sample, scores in zip(
            counts, reversed(counts), samples, ngram_scores
        ):
            scores.update(
                _discriminative_ngrams(target, other, sample.size / total_size)
            )
    return CompressionModel(
        *[sample.dictionary(scores) for sample, scores in zip(samples, ngram_scores)]
    )


def _discriminative_ngrams(
    target: tuple, other: tuple, class_fraction: float
) -> dict[int, float]:
    """Return the log-likelihood ratio of each n-gram overrepresented in the target class.

    `class_fraction` is that class's fraction of all text. The ratio must be significant after
    correcting for the number of n-grams tested.
    """
    (ngrams, counts), (other_ngrams, other_counts) = target, other
    background_counts = np.zeros(len(ngrams))
    _, target_idx, other_idx = np.intersect1d(
        ngrams, other_ngrams, assume_unique=True, return_indices=True
    )
    background_counts[target_idx] = other_counts[other_idx]
    totals = counts + background_counts
    llr = counts * np.log(counts / (totals * class_fraction))
    llr += background_counts * np.log(
        np.maximum(background_counts, 1) / (totals * (1 - class_fraction))
    )
    selected = (
        counts * (1 - class_fraction)
        >= MIN_CONTRAST * background_counts * class_fraction
    )
    selected &= llr > math.log1p(_SLICES * len(ngrams))
    return dict(zip(ngrams[selected].tolist(), llr[selected].tolist()))
