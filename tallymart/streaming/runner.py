"""Read the feed as a stream and publish each micro-batch exactly once.

Every streaming job stores its checkpoint and tables under one folder and resumes from there on
restart. If the trigger interval `every` is set, e.g. "1 minute", the job keeps running; otherwise
it processes the available files and stops.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallymart.schemas import FEED, SCHEMAS
from tallymart.sources import files
from tallymart.sources.publishing import PendingSnapshot
from tallymart.sources.scratch import scratch_scope
from tallymart.sources.tables import read_parquet


@dataclass(frozen=True)
class Landing:
    """A folder that receives fully written files, with a limit on files per micro-batch."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def reader(self) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch`. Fails if the folder is missing."""
        files.require_path(self.spark, self.folder, "landing folder")
        # By default Spark skips files last modified more than a week before the newest one.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return self.spark.readStream.options(**options)

    def messages(self) -> DataFrame:
        """Read the order feed from Parquet files as a streaming DataFrame."""
        return self.reader().schema(SCHEMAS[FEED]).parquet(self.folder)


def make_batched_landing_zone(
    source_df: DataFrame, folder: str, num_batches: int
) -> Landing:
    """Return a landing zone that reads the files of `source_df` in about `num_batches` batches."""
    files_per_batch = max(1, math.ceil(len(source_df.inputFiles()) / num_batches))
    return Landing(source_df.sparkSession, folder, files_per_batch)


def replay_feed(feed: DataFrame, folder: str, num_batches: int) -> Landing:
    """Write an archived feed to a new folder, to backfill a job in about `num_batches` batches."""
    feed.write.option(
        "maxRecordsPerFile", math.ceil(feed.count() / num_batches)
    ).parquet(folder)
    return make_batched_landing_zone(
        read_parquet(feed.sparkSession, folder, FEED), folder, num_batches
    )


def publish_batches(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, PendingSnapshot], None],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a pending snapshot at `root` with `process_batch`, then publish it.

    All job state is stored in the snapshot's tables, and the batch ID is published with them. This
    makes writes idempotent: if Spark replays a batch because the job stopped between publishing and
    checkpointing, the batch is skipped.
    """

    @scratch_scope()
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = PendingSnapshot(batch.sparkSession, root)
        if snapshot.notes.get("batch_id") != batch_id:
            process_batch(batch, snapshot)
            snapshot.publish(batch_id=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{root}/_checkpoint").start()
