"""Read and write token ids, compressed with one Re-Pair grammar per shard.

A token directory contains two Parquet tables. `shards` has one row per shard, in document order,
with the document ids, per-document token counts, and the grammar serialized as binary arrays.
Each array starts with a one-byte header giving the width of its little-endian unsigned integers.
`index` stores each shard's offset in the global token stream, so that a range read only
decompresses the data covering that range.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import fields
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, xxhash64
from tokenizers import Tokenizer

from featureloom.llm.arrays import lengths_to_offsets, split_batches
from featureloom.llm.grammar import Grammar, compress
from featureloom.llm.steps import broadcast_if_small, text_bytes
from featureloom.llm.tokenizing import WordEncoder, encode_texts
from featureloom.operators.ordering import with_running_totals
from featureloom.sources.storage import require_path_absent

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)
_INDEX_SCHEMA = "shard long, start long, n_tokens long"
_BATCH_BYTES = 1 << 18


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each document in full, append `eos_token_id`, and write shards in `doc_id` order.

    `output_dir` must not exist. `by_word` is much faster, but requires a tokenizer with an
    end-of-word suffix. A shard is flushed after about `shard_tokens` tokens, always at a document
    boundary. Null or empty text is encoded as just `eos_token_id`. Null `doc_id` values sort
    first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces
    no shards. Only `doc_id` and `text` are read.
    """
    spark = documents.sparkSession
    require_path_absent(spark, output_dir)
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encode" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(tokenizer_bc.value["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = (
                WordEncoder(tokenizer) if by_word else partial(encode_texts, tokenizer)
            )
            tokenizer_bc.value["encode"] = encode
        shard_id, pending = TaskContext.get().partitionId() << 32, []
        for batch in split_batches(batches, "text", min(_BATCH_BYTES, shard_tokens)):
            ids, counts = tokenizer_bc.value["encode"](batch["text"].to_pylist())
            pending.append(
                (
                    batch["doc_id"],
                    np.insert(ids, np.cumsum(counts), eos_token_id),
                    counts + 1,
                )
            )
            if sum(len(ids) for _, ids, _ in pending) >= shard_tokens:
                yield _build_shard(shard_id, *zip(*pending))
                shard_id, pending = shard_id + 1, []
        if pending:
            yield _build_shard(shard_id, *zip(*pending))

    texts = documents.select(
        col("doc_id").cast("long"), text_bytes("text").alias("text")
    )
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"))
    sorted_texts.mapInArrow(encode_partition, _SHARD_SCHEMA).write.parquet(
        f"{output_dir}/shards"
    )

    sizes = _read_shards(spark, output_dir).select("shard", "n_tokens")
    start = (col("running_n_tokens") - col("n_tokens")).alias("start")
    index = with_running_totals(sizes, ["shard"], ["n_tokens"]).select(
        "shard", start, "n_tokens"
    )
    index.write.parquet(f"{output_dir}/index")


def _build_shard(
    shard_id: int, doc_ids: tuple, token_ids: tuple, counts: tuple
) -> pa.RecordBatch:
    grammar = compress(np.concatenate(token_ids))
    counts = np.concatenate(counts)
    columns = {
        "shard": [shard_id],
        "n_tokens": [counts.sum()],
        "doc_ids": pa.ListArray.from_arrays(
            [0, len(counts)], pa.concat_arrays(doc_ids)
        ),
        "doc_tokens": [counts],
    }
    return pa.record_batch(
        columns
        | {name: [_pack_integers(getattr(grammar, name))] for name in _GRAMMAR_FIELDS}
    )


def _pack_integers(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _deserialize_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            arrays = (
                np.frombuffer(shard[name][1:], f"<u{shard[name][0]}")
                for name in _GRAMMAR_FIELDS
            )
            yield shard, Grammar(*arrays)


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{token_dir}/shards")


def _read_index(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{token_dir}/index")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian uint32) per document."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            offsets = lengths_to_offsets(
                counts := np.array(shard["doc_tokens"], np.int64)
            )
            buffers = [
                (4 * offsets).astype(np.int32),
                grammar.decode().astype("<u4", copy=False),
            ]
            token_ids = pa.Array.from_buffers(
                pa.binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
            )
            doc_ids = pa.array(shard["doc_ids"], pa.int64())
            starts = shard["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": counts,
                    "ids": token_ids,
                }
            )

    shard_offsets = broadcast_if_small(_read_index(spark, token_dir).drop("n_tokens"))
    shards = _read_shards(spark, token_dir).join(shard_offsets, "shard")
    return shards.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [start, stop), as one row of `start` and `ids` per overlapping shard."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _deserialize_grammars(batches):
            slice_start = max(start, shard["start"])
            token_ids = grammar.decode(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": [token_ids.astype(np.int64)]}
            )

    overlaps = greatest("start", lit(start)) < least(
        expr("start + n_tokens"), lit(stop)
    )
    shard_offsets = _read_index(spark, token_dir).filter(overlaps).drop("n_tokens")
    bounds = shard_offsets.agg(F.min("shard"), F.max("shard")).first()
    shards = _read_shards(spark, token_dir).filter(col("shard").between(*bounds))
    shards = shards.select("shard", *_GRAMMAR_FIELDS).join(
        broadcast_if_small(shard_offsets), "shard"
    )
    return shards.mapInArrow(decode_partition, "start long, ids array<long>")
