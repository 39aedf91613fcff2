"""Base class for streaming jobs that process Parquet files arriving in a folder."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tianguis.sources.published import PublishedTable

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def epoch_week(timestamp: Column) -> Column:
    """Return the ``week`` partition value for a timestamp: whole weeks since the Unix epoch."""
    return F.floor(F.unix_date(timestamp.cast("date")) / 7).cast("int").alias("week")


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``out``.

    Restarting with the same ``out`` resumes from the checkpoint.
    """

    schema: str

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed micro-batch."""

    def start(
        self,
        feed: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Stream from the folder ``feed`` at the trigger interval ``every``, or until caught up if it is unset."""
        stream_df = (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Process all available files, then return the result."""
        self.start(feed, files_per_batch).awaitTermination()
        return self.read()

    def replay(
        self, source_df: DataFrame, n_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Backfill from a stored table, range-partitioned into feed files by arrival time."""
        feed_table = PublishedTable(self.spark, f"{self.out}/replayed_feed")
        if not feed_table.exists():
            files_per_batch = max(
                math.ceil(source_df.rdd.getNumPartitions() / n_batches), 1
            )
            partitioned_df = source_df.repartitionByRange(
                n_batches * files_per_batch, "received_at", source_df.columns[0]
            )
            feed_table.write(partitioned_df, files_per_batch=files_per_batch)
        return self.catch_up(
            feed_table.folders()[0], feed_table.notes()["files_per_batch"]
        )
