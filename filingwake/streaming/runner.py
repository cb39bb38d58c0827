"""Run streams with a configurable micro-batch size and trigger."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filingwake.scratch import new_scratch_path
from filingwake.sources.arrivals import ArrivalLog
from filingwake.sources.folder import FolderFeed, list_files
from filingwake.sources.folder_times import FolderTimestampIndex

BatchProcessor = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Schedule:
    """Runs a stream. By default it processes all available files and stops; the next run resumes from there.

    With an `interval` such as "1 minute", it polls for new files until stopped. With `settle_seconds`,
    folder scans skip unchanged folders; see `FolderTimestampIndex`.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    settle_seconds: float | None = None

    def run(
        self, stream: DataFrame, process_batch: BatchProcessor, checkpoint_dir: str
    ) -> None:
        """Call `process_batch` with each batch and its id, checkpointing to `checkpoint_dir`. Replays reuse the id."""
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow_folder(
        self,
        spark: SparkSession,
        feed: FolderFeed,
        root: str,
        process_batch: BatchProcessor,
        checkpoint_dir: str,
    ) -> None:
        """Like `run`, but for files landing in a folder tree, including hidden and empty files.

        Each poll records the listing in an `ArrivalLog` and processes all uncommitted offsets.
        A batch's id is its start offset.
        """
        arrivals = ArrivalLog(spark, checkpoint_dir)

        def record_arrivals() -> int:
            if self.settle_seconds is None:
                return arrivals.record(list_files(spark, root, feed.suffix))
            timestamp_index = FolderTimestampIndex(
                spark, f"{checkpoint_dir}/folder_times", self.settle_seconds
            )
            with timestamp_index.changed_files(root, feed.suffix) as listing:
                return arrivals.record(listing)

        def poll(*_: object) -> None:
            latest_offset = record_arrivals()
            batch_size = self.files_per_batch or max(latest_offset, 1)
            for start in range(arrivals.committed, latest_offset, batch_size):
                end = min(start + batch_size, latest_offset)
                process_batch(
                    feed.shape(arrivals.between(start, end), root, start), start
                )
                arrivals.commit(end)

        if self.interval:
            trigger_stream = (
                spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            self.run(trigger_stream, poll, new_scratch_path(spark, "clock"))
        else:
            poll()


AVAILABLE_NOW = Schedule()
