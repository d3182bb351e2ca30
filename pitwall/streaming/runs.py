"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pitwall.scratch import temporary_stages
from pitwall.session import session_settings, get_parallelism
from pitwall.sources import storage
from pitwall.sources.catalog import table_settings
from pitwall.sources.tables import Table

_BATCH_BYTES_PER_TASK = 256 * 2**20

# State may never expire, so keep it off the heap: in RocksDB on executor disks, with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each store (one per task and operator) preallocates megabytes of disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On local or mounted disks, Hadoop already writes checksums and Spark's default rename spawns subprocesses.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query. `checkpoint` is permanently tied to the query's tables.

    Without an `interval`, the query processes all available data and stops. With one, such as "1 minute", it keeps
    running on a processing-time trigger.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> StreamingQuery:
        """Append `df` to a table with no other writers. The file sink's metadata log ensures exactly-once output."""
        with self._writer(df) as writer:
            return writer.option("path", table.folder).toTable(
                table.identifier, "parquet", partitionBy=partition_by
            )

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch is replayed after a failure."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_stages(df.sparkSession):
                process_batch(batch_df, batch_id)

        with self._writer(df) as writer:
            return (
                writer.outputMode(output_mode)
                .foreachBatch(process_with_cleanup)
                .start()
            )

    @contextmanager
    def _writer(self, df: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a stream writer. A query captures session settings at startup, so they can be restored afterwards."""
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(get_parallelism(spark))
        }
        if storage.qualify_path(spark, self.checkpoint).startswith("file:"):
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        with table_settings(spark), session_settings(spark, settings):
            yield df.writeStream.trigger(**trigger).option(
                "checkpointLocation", self.checkpoint
            )


def create_file_stream_reader(spark: SparkSession, source_dir: str) -> DataStreamReader:
    """Create a reader for all new files in `source_dir`, regardless of age, with batches sized to the cluster."""
    storage.create_directory(spark, source_dir)
    return spark.readStream.options(
        maxFileAge="36500d",
        maxBytesPerTrigger=get_parallelism(spark) * _BATCH_BYTES_PER_TASK,
    )


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving in `source_dir` as a stream."""
    return (
        create_file_stream_reader(spark, source_dir).schema(schema).parquet(source_dir)
    )
