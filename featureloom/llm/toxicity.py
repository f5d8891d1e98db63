"""Document toxicity scoring based on compression distance."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from featureloom.functions import ColumnOrName
from featureloom.llm.arrays import split_batches
from featureloom.llm.compression_model import CompressionModel, fit_compression_model
from featureloom.llm.steps import broadcast_if_small, hash_sample, stored, text_bytes
from featureloom.operators.sizing import create_literal_df

_BATCH_BYTES = 1 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 4_000,
    max_bytes: int = 4 << 20,
) -> CompressionModel:
    """Fit a model on documents whose `toxic` label is 0 or 1, using text as the only feature.

    Training uses a deterministic sample of untruncated texts, with each class capped at
    `max_texts` texts and `max_bytes` total bytes. Texts are deduplicated and treated as toxic if
    any of their labels is 1. Null or invalid labels, rows with a null id, and all other columns
    are ignored. If either class has no examples, as with empty input, the model classifies
    nothing as toxic.
    """
    labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = stored(labels.agg(F.max("toxic").alias("toxic")), "labels")
    examples = (
        documents.select("doc_id", text_bytes("text").alias("text"))
        .join(broadcast_if_small(labels), "doc_id")
        .withColumn("key", xxhash64("text"))
    )
    text_index = examples.groupBy("key").agg(
        F.max("toxic").alias("toxic"), F.max(octet_length("text")).alias("size")
    )
    text_index = stored(text_index, "labelled-texts")
    class_counts = dict(text_index.groupBy("toxic").count().collect())

    label_by_key = {}
    for label, count in class_counts.items():
        remaining_bytes = max_bytes
        candidates = text_index.filter(col("toxic") == label)
        for row in hash_sample(candidates, count, max_texts, col("key")).collect():
            if row.size <= remaining_bytes:
                label_by_key[row.key] = label
                remaining_bytes -= row.size
    keys = create_literal_df(
        documents.sparkSession, [(key,) for key in label_by_key], "key long"
    )
    sample = examples.join(broadcast(keys), "key").groupBy("key").agg(F.min("text"))
    non_toxic, toxic = texts_by_label = [], []
    for key, text in sorted(sample.collect()):
        texts_by_label[label_by_key[key]].append(bytes(text))

    model = fit_compression_model(toxic, non_toxic)
    if not (toxic and non_toxic):
        return model
    # The classes are sampled at different rates, so correct the intercept for the known bias.
    log_odds_offset = math.log(
        class_counts[1] / len(toxic) * len(non_toxic) / class_counts[0]
    )
    return replace(
        model, weights=(model.weights[0] + log_odds_offset, *model.weights[1:])
    )


def toxicity_score(model: CompressionModel, text: ColumnOrName) -> Column:
    """Return the probability that a text is toxic, using windows that cover the entire text.

    Null is treated as empty text, which scores low. Identical texts get identical scores.
    """

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": column}) for column in columns)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield pa.array(np.round(model.scores(batch["text"].to_pylist()), 12))

    return score(text_bytes(text))


def drop_toxic(
    documents: DataFrame, model: CompressionModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below `threshold`, leaving all columns unchanged.

    The filter ignores ids, and duplicate rows are either all kept or all dropped. Empty input
    produces empty output.
    """
    return documents.filter(toxicity_score(model, documents["text"]) < threshold)
