"""Streaming survival predictions for incoming passenger files."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from featureloom.models.survival import predict_survival
from featureloom.sources.passengers import UNLABELED_SCHEMA, parse_passengers
from featureloom.streaming.feed import Feed


def start_scoring(
    spark: SparkSession, feed: Feed, model_path: str, output_path: str
) -> StreamingQuery:
    """Score each valid unlabeled record and append `passenger_id,survived` to a CSV directory.

    The query is stateless and needs no shuffle. Spark's file sink commits each batch exactly once.
    """
    passengers = parse_passengers(feed.lines(spark).toDF("raw_line"), UNLABELED_SCHEMA)
    predictions = predict_survival(PipelineModel.load(model_path), passengers).drop(
        "probability"
    )
    return feed.start(predictions.writeStream.format("csv").option("path", output_path))
