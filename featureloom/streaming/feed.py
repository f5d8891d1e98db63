"""File source and trigger configuration for Structured Streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from featureloom.sources.batch_tables import BatchLog
from featureloom.sources.storage import list_names

# By default, Spark silently ignores files more than a week older than the latest file.
MAX_FILE_AGE = "36500d"
MIN_LISTING_TASKS = 16
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A streaming file source: a landing directory and a checkpoint that tracks processed files.

    If `interval` is set (e.g. '1 minute'), the query runs on a processing-time trigger. Otherwise
    it processes the available files and stops. Each checkpoint belongs to a single output and
    must be kept together with it.

    By default, Spark lists each file of a micro-batch in a separate task, and the task overhead
    sent to the driver far exceeds the listing itself. Reading a feed therefore sets the session's
    listing parallelism to about one task per core, unless it is already configured.
    """

    landing: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream the lines of incoming files in a `value` column."""
        return self._reader(spark).schema("value string").text(self.landing)

    def files(self, spark: SparkSession) -> DataFrame:
        """Stream each incoming file's `path` and `content`. Content is read only if selected."""
        return (
            self._reader(spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.landing)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a streaming query with this feed's checkpoint and trigger."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )

    def start_batches(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        table: BatchLog,
    ) -> StreamingQuery:
        """Start or resume a `foreachBatch` query in which `write_batch` writes to `table`.

        Raises ValueError if the checkpoint is new but the table already has batches. Batch IDs
        would restart at 0, and the table would skip those batches as already written.
        """
        if table.has(0) and not list_names(df.sparkSession, self.checkpoint):
            raise ValueError(
                f"{table.path} can only be continued with its own checkpoint"
            )
        return self.start(df.writeStream.foreachBatch(write_batch))

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            n_tasks = max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
            spark.conf.set(_LISTING_PARALLELISM_KEY, n_tasks)
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=MAX_FILE_AGE
        )
