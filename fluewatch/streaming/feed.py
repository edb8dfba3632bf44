"""Micro-batch streaming of the readings feed, with exactly-once writes to a table store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fluewatch.jobs.races import retry_on_conflict
from fluewatch.sources.files import HadoopDirectory
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.schemas import INPUT_SCHEMAS
from fluewatch.sources.store import TableStore

_CHECKPOINT_DIR = "checkpoint"

# Processes one micro-batch. The handler must include the given progress metadata in its commit.
BatchHandler = Callable[[DataFrame, Mapping[str, int]], None]


@contextmanager
def _with_adaptive_execution(
    session: SparkSession, like: SparkSession
) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of `like` to `session`.

    Stateful streams disable AQE, but batch queries on their output need it to handle skew.
    """
    conf_key = "spark.sql.adaptive.enabled"
    original_value = session.conf.get(conf_key)
    session.conf.set(conf_key, like.conf.get(conf_key))
    try:
        yield
    finally:
        session.conf.set(conf_key, original_value)


@dataclass(frozen=True)
class ReadingsFeed:
    """File source over the readings table for a single streaming job.

    The job processes the available files and returns, or polls for new ones if `every_seconds` is set.
    It resumes from `progress_dir`, which must not be shared with another job. `is_final` means that no
    more files will arrive, so any periods still open are finalized.
    """

    inputs: InputTables
    progress_dir: str
    files_per_batch: int | None = None
    every_seconds: int | None = None
    is_final: bool = False

    def __post_init__(self) -> None:
        if self.is_final and self.every_seconds is not None:
            raise ValueError("a feed that has ended cannot be watched for new files")

    def is_one_batch(self) -> bool:
        """Return whether this is the job's first run and its first batch will contain the entire, final feed."""
        is_first_run = not HadoopDirectory(self.inputs.spark, self.progress_dir).exists(
            _CHECKPOINT_DIR
        )
        return is_first_run and self.is_final and self.files_per_batch is None

    def readings(self) -> DataFrame:
        parent_path, table_name = self.inputs.path("readings").rsplit("/", 1)
        parent_dir = HadoopDirectory(self.inputs.spark, parent_path)
        if not parent_dir.exists(table_name) or parent_dir.children(table_name):
            # Validate the schema with a batch read, since a stream would fill missing columns with nulls.
            self.inputs.readings()
        reader = self.inputs.spark.readStream.schema(INPUT_SCHEMAS["readings"])
        reader = reader.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False, recursiveFileLookup=True
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the table can be either a single file or a directory.
        return reader.parquet(f"{parent_path}/{{{table_name}}}")

    def apply_batches(
        self,
        stream_df: DataFrame,
        store: TableStore,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Run `handler` on each micro-batch. The batch ID is committed with the data, so replays are skipped.

        If a commit conflicts with a concurrent writer, the batch is retried and the stream continues.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            progress_key = f"stream:{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            store.refresh()
            if batch_id > store.progress.get(progress_key, -1):
                with _with_adaptive_execution(
                    batch_df.sparkSession, like=self.inputs.spark
                ):
                    handler(batch_df, {progress_key: batch_id})
                store.merge_appends()
            else:
                # Spark only commits a batch's streaming state once the batch has been fully consumed.
                batch_df.write.format("noop").mode("append").save()

        def process_with_retry(batch_df: DataFrame, batch_id: int) -> None:
            retry_on_conflict(store, lambda: process_batch(batch_df, batch_id))

        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_with_retry)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self.progress_dir}/{_CHECKPOINT_DIR}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
