"""Exact substring deduplication using a distributed suffix sort.

Every suffix in the corpus is sorted by its first `length` bytes (its window). Identical windows
must reach the same task, so they are partitioned by anchor: the minimum hash of the window's short
substrings (a minimizer). Adjacent windows usually share an anchor and are shuffled as one text
segment, which costs about 3.5 bytes per window instead of `length`, before compression. Hashes are
used only for partitioning; duplicates are confirmed by comparing bytes.

An anchor is hot if it has more windows than one task should sort. To avoid skew, its windows are
deduplicated map-side, and each first occurrence is shuffled individually by a hash of all its bytes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zeroifnull,
)

from featureloom.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_1,
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
    unaligned_view,
)
from featureloom.llm.steps import (
    broadcast_if_small,
    stored,
    text_bytes,
    document_version,
)
from featureloom.llm.suffix_sort import duplicate_mask

# Maximum number of anchors treated as hot. The rest are still sorted exactly, in larger tasks.
MAX_HOT_ANCHORS = 1_000_000

_NULL_ID = 2**63 - 1
_SPANS_SCHEMA = "spans array<struct<start: long, stop: long>>"
# A segment's document is identified by `place` (the doc_id sort key) and `version`.
_SEGMENT_DTYPE = np.dtype(
    [
        ("place", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("n_windows", "i4"),
        ("bucket", "u2"),
    ]
)
_BATCH_BYTES = 1 << 18
_PAYLOAD_BYTES = 32 << 20
_MAX_BUFFERED_WINDOWS = 1 << 22
_SORT_BATCH_SIZE = 1 << 16

# Segments ready to shuffle: (metadata rows, partition keys, texts).
_RoutedSegments = tuple[np.ndarray, np.ndarray, list[bytes]]


def remove_repeated_spans(
    documents: DataFrame, length: int = 100, group_windows: int = 1 << 22
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. Occurrences
    are ordered by doc_id, then start offset. They may overlap, and all are matched against the
    original input. Returns, for each row: doc_id, n_bytes, n_removed, the maximal removed `spans`
    (zero-based start, stop) and the `kept` bytes, which may start or end mid-character.
    `group_windows` controls task size and does not affect the result.

    Null text is treated as empty. Null ids sort last, and texts sharing an id are ordered by hash.
    Rows with the same id and text count as one document and each receive its result. Empty input
    returns no rows. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("Repeated strings must be at least 8 bytes long")
    texts_df = documents.select(
        col("doc_id").cast("long"),
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("place"),
        document_version(documents).alias("version"),
        text_bytes("text").alias("text"),
    )
    partitioner = _build_partitioner(texts_df, length, group_windows)
    payloads_df = texts_df.drop("doc_id").mapInArrow(
        partitioner.deal, "group int, segments binary, data binary"
    )
    payloads_df = payloads_df.repartitionById(_shuffle_partitions(texts_df), "group")
    duplicates_df = payloads_df.groupBy("group").applyInArrow(
        lambda group: _find_repeated_spans(group, length),
        "place long, version long, start int, stop int",
    )
    spans_df = duplicates_df.groupBy("place", "version").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )
    spans_df = stored(
        spans_df.mapInArrow(_merge_spans, f"place long, version long, {_SPANS_SCHEMA}"),
        "repeated-spans",
    )
    return (
        texts_df.join(broadcast_if_small(spans_df), ["place", "version"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove_spans_from_batches,
            f"doc_id long, n_bytes long, n_removed long, {_SPANS_SCHEMA}, kept binary",
        )
    )


def compute_anchors(data: bytes, length: int) -> np.ndarray:
    """Return each window's anchor: the minimum hash of its fixed-size substrings (up to 24 bytes)."""
    words = unaligned_view(data, "<u8") * MIX_1
    words ^= words >> np.uint64(29)
    n_words = min(max(length // 32, 1), 3)
    hashes = words * GOLDEN_GAMMA
    for offset in range(8, 8 * n_words, 8):
        hashes = hashes[:-8]
        hashes += words[offset:]
        hashes *= GOLDEN_GAMMA
    width, target_width = 1, length - 8 * n_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


class _Segments(NamedTuple):
    """Runs of consecutive windows, with the offset of each run's text in `data`."""

    rows: np.ndarray
    offsets: np.ndarray
    data: bytes

    @classmethod
    def end_to_end(
        cls, rows: list[np.ndarray], texts: Iterable[bytes], length: int
    ) -> "_Segments":
        rows = np.concatenate(rows)
        return cls(
            rows,
            lengths_to_offsets(rows["n_windows"] + (length - 1))[:-1],
            b"".join(texts),
        )

    def take(self, selection: np.ndarray | slice) -> "_Segments":
        return self._replace(rows=self.rows[selection], offsets=self.offsets[selection])

    def parts(self, window_ids: np.ndarray, merge: bool) -> "_Segments":
        """Convert windows, indexed across all segments, to segments, optionally merging runs."""
        window_offsets = lengths_to_offsets(self.rows["n_windows"])
        segment_ids = np.searchsorted(window_offsets, window_ids, "right") - 1
        run_starts = np.arange(len(window_ids))
        if merge:
            run_starts = np.flatnonzero(
                run_start_mask(window_ids - run_starts) | run_start_mask(segment_ids)
            )
        subsegments = self.take(segment_ids[run_starts])
        shifts = window_ids[run_starts] - window_offsets[segment_ids[run_starts]]
        subsegments.rows["start"] += shifts
        subsegments.rows["n_windows"] = np.diff(run_starts, append=len(window_ids))
        return subsegments._replace(offsets=subsegments.offsets + shifts)

    def sort(self, length: int) -> Iterator[tuple["_Segments", np.ndarray]]:
        """Yield sorted segments and a mask of their duplicate windows for each chunk of buckets."""
        sort_keys = ("start", "version", "place", "bucket")
        sorted_segments = self.take(np.lexsort([self.rows[name] for name in sort_keys]))
        # Deduplicate segments so that identical input rows do not count as repeats of each other.
        sorted_segments = sorted_segments.take(run_start_mask(sorted_segments.rows))
        bounds = np.append(
            np.flatnonzero(run_start_mask(sorted_segments.rows["bucket"])),
            len(sorted_segments.rows),
        )
        bucket_sizes = np.diff(
            lengths_to_offsets(sorted_segments.rows["n_windows"])[bounds]
        )
        for chunk in chunk_by_size(bucket_sizes, _SORT_BATCH_SIZE):
            segments = sorted_segments.take(
                slice(bounds[chunk.start], bounds[chunk.stop])
            )
            counts = segments.rows["n_windows"]
            starts = concat_ranges(segments.offsets, counts)
            buckets = np.repeat(segments.rows["bucket"], counts)
            yield segments, duplicate_mask(self.data, starts, buckets, length)

    def texts(self, length: int) -> list[bytes]:
        stops = self.offsets + self.rows["n_windows"] + (length - 1)
        return [
            self.data[start:stop]
            for start, stop in zip(self.offsets.tolist(), stops.tolist())
        ]


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows into groups. Known duplicates are sent as negative counts without text."""

    length: int
    n_groups: int
    crowded: np.ndarray

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer segments and emit one compressed payload per group on each flush."""
        buffer, buffered_bytes = [], 0
        for rows, keys, texts in self._outgoing(batches):
            buffer.append((rows, keys, texts))
            buffered_bytes += sum(map(len, texts)) + rows.nbytes
            if buffered_bytes >= _PAYLOAD_BYTES:
                yield self._parcels(*zip(*buffer))
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield self._parcels(*zip(*buffer))

    def _outgoing(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_RoutedSegments]:
        """Yield segments to shuffle, buffering those with hot anchors for map-side deduplication."""
        rows, texts, n_buffered = [], [], 0
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            segments, keys = self._segments(batch)
            is_hot = self.crowded.searchsorted(keys) < self.crowded.searchsorted(
                keys, "right"
            )
            regular_segments = segments.take(~is_hot)
            hot_segments = segments.take(is_hot)
            yield regular_segments.rows, keys[~is_hot], regular_segments.texts(
                self.length
            )
            rows.append(hot_segments.rows)
            texts += hot_segments.texts(self.length)
            n_buffered += hot_segments.rows["n_windows"].sum()
            if n_buffered >= _MAX_BUFFERED_WINDOWS:
                yield from self._singly(_Segments.end_to_end(rows, texts, self.length))
                rows, texts, n_buffered = [], [], 0
        if n_buffered:
            yield from self._singly(_Segments.end_to_end(rows, texts, self.length))

    def _singly(self, segments: _Segments) -> Iterator[_RoutedSegments]:
        """Yield each window's first occurrence individually and the rest as known duplicates."""
        for chunk, is_duplicate in segments.sort(self.length):
            distinct_windows = chunk.parts(np.flatnonzero(~is_duplicate), merge=False)
            for start in range(0, len(distinct_windows.rows), _SORT_BATCH_SIZE):
                batch = distinct_windows.take(slice(start, start + _SORT_BATCH_SIZE))
                texts = batch.texts(self.length)
                yield batch.rows, np.fromiter(
                    map(xxhash.xxh3_64_intdigest, texts), np.uint64
                ), texts
            duplicates = chunk.parts(np.flatnonzero(is_duplicate), merge=True).rows
            duplicates["n_windows"] *= -1
            yield duplicates, duplicates["version"].astype(np.uint64), [b""] * len(
                duplicates
            )

    def _segments(self, batch: pa.RecordBatch) -> tuple[_Segments, np.ndarray]:
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        doc_starts = lengths_to_offsets(sizes)[:-1]
        keys = compute_anchors(data, self.length)
        stops = doc_starts + np.maximum(sizes - self.length + 1, 0)
        bounds = np.sort(
            np.concatenate([np.flatnonzero(run_start_mask(keys)), doc_starts, stops])
        )
        offsets, counts = bounds[:-1], np.diff(bounds)
        doc_indices = np.searchsorted(doc_starts, offsets, "right") - 1
        is_valid = (counts > 0) & (offsets < stops[doc_indices])
        offsets = offsets[is_valid]
        doc_indices = doc_indices[is_valid]
        rows = np.zeros(len(offsets), _SEGMENT_DTYPE)
        for name in ("place", "version"):
            rows[name] = batch[name].to_numpy()[doc_indices]
        rows["start"], rows["n_windows"] = (
            offsets - doc_starts[doc_indices],
            counts[is_valid],
        )
        rows["bucket"] = keys[offsets]
        return _Segments(rows, offsets, data), keys[offsets]

    def _parcels(self, rows: tuple, keys: tuple, texts: tuple) -> pa.RecordBatch:
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)
        rows["bucket"], groups = np.divmod(keys, np.uint64(self.n_groups))
        texts_by_group = defaultdict(list)
        for group, text in zip(
            groups.tolist(), (text for chunk in texts for text in chunk)
        ):
            texts_by_group[group].append(text)
        order = np.argsort(groups, kind="stable")
        rows_by_group = np.split(
            rows[order], np.flatnonzero(run_start_mask(groups[order]))[1:]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            {
                "group": pa.array(sorted(texts_by_group), pa.int32()),
                "segments": [
                    compress(group_rows.tobytes()) for group_rows in rows_by_group
                ],
                "data": [
                    compress(b"".join(texts_by_group[group]))
                    for group in sorted(texts_by_group)
                ],
            }
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_partitioner(
    texts_df: DataFrame, length: int, group_windows: int
) -> _WindowPartitioner:
    """Choose the group count and detect hot anchors by sampling evenly spaced windows."""

    @arrow_udf("long")
    def anchor_udf(windows: pa.Array) -> pa.Array:
        return pa.array(
            compute_anchors(b"".join(windows.to_pylist()), length)[::length].view(
                np.int64
            )
        )

    step = max(group_windows >> 10, 1)
    first_start = pmod("version", lit(step)).cast("int")
    last_start = F.length("text") - length
    starts_df = texts_df.filter(first_start <= last_start).select(
        "text", sequence(first_start, last_start, lit(step)).alias("at")
    )
    windows = transform("at", lambda start: substring("text", start + 1, length))
    sample_df = starts_df.select(explode(windows).alias("window"))
    counts_df = (
        sample_df.select(anchor_udf("window").alias("anchor")).groupBy("anchor").count()
    )
    counts_df = stored(counts_df, "anchor-counts")

    (n_sampled,) = counts_df.agg(zeroifnull(F.sum("count"))).first()
    n_groups = max(n_sampled * step // group_windows, 8 * _shuffle_partitions(texts_df))
    hot_anchors = counts_df.filter(col("count") > max(n_sampled // n_groups, 8))
    hot_anchors = (
        hot_anchors.orderBy(desc("count")).limit(MAX_HOT_ANCHORS).toArrow()["anchor"]
    )
    return _WindowPartitioner(
        length, n_groups, np.sort(hot_anchors.to_numpy().view(np.uint64))
    )


def _find_repeated_spans(payloads: pa.Table, length: int) -> pa.Table:
    """Return the byte ranges covered by a group's duplicate windows."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows, texts = (
        map(decompress, payloads[name].to_pylist()) for name in ("segments", "data")
    )
    rows = np.frombuffer(b"".join(rows), _SEGMENT_DTYPE)
    known_duplicates = rows[rows["n_windows"] < 0]
    rows = rows[rows["n_windows"] > 0]
    segments = _Segments.end_to_end([rows], texts, length)
    new_duplicates = [
        chunk.parts(np.flatnonzero(is_duplicate), merge=True).rows
        for chunk, is_duplicate in segments.sort(length)
    ]
    duplicates = np.concatenate([known_duplicates, *new_duplicates])
    columns = {name: duplicates[name].copy() for name in ("place", "version", "start")}
    return pa.table(
        columns
        | {"stop": duplicates["start"] + abs(duplicates["n_windows"]) + (length - 1)}
    )


def _merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent spans within each document."""

    def merge_intervals(sorted_spans: list[dict]) -> list[dict]:
        spans = sorted_spans[:1]
        for span in sorted_spans[1:]:
            if span["start"] <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(spans[-1]["stop"], span["stop"])
            else:
                spans.append(span)
        return spans

    for batch in batches:
        spans = pa.array(
            [merge_intervals(doc_spans.as_py()) for doc_spans in batch["spans"]]
        )
        yield batch.drop_columns("spans").append_column("spans", spans)


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
        deduped_texts = [
            _remove_spans(text, doc_spans) for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(deduped)
                    for text, deduped in zip(texts, deduped_texts)
                ],
                "spans": pa.array(spans, batch["spans"].type),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
