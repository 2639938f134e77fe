"""Shared streaming infrastructure: the file source, query startup and the upsert sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmill.functions.file_names import input_path_segment
from tripmill.operators.dedup import max_row_per_key
from tripmill.schema import SOURCE_FILE
from tripmill.session import session_settings
from tripmill.sources.tables import TABLE_SCHEMAS
from tripmill.storage.sinks import PARQUET_SETTINGS
from tripmill.storage.stored_table import StoredTable
from tripmill.storage.workspace import cached, create_work_folder

# Rows may be months late, so state is never evicted. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A backlog is split into micro-batches of this size, so only one is reprocessed after a failure.
MAX_BYTES_PER_BATCH = 64 * 1024**3


@dataclass(frozen=True)
class StreamTarget:
    """The output folder, checkpoint location and trigger interval of a streaming job.

    With an ``interval`` such as '1 minute', the job runs until it is stopped. Without one, it
    processes all available files and terminates.
    """

    output_folder: str
    progress_folder: str
    interval: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> "StreamTarget":
        """Create a target in the shared work folder for a one-off job."""
        folder = create_work_folder(spark, purpose)
        return cls(f"{folder}/output", f"{folder}/progress")

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start appending a stream's rows to the output folder as Parquet, exactly once."""
        writer = df.writeStream.format("parquet").option("path", self.output_folder)
        return self._start(df.sparkSession, writer)

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start passing micro-batches and their IDs to ``process_batch``; it must be idempotent."""
        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(spark, STATE_SETTINGS | PARQUET_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.progress_folder
            )


@dataclass(frozen=True)
class RunningTotals:
    """A stored table with the latest totals for each group of a streaming aggregation.

    ``counter`` is the column that counts a group's rows. It increases monotonically, so the row
    with the highest count is the latest, and replaying a batch is a no-op.
    """

    schema: str
    keys: Sequence[str]
    counter: str
    partition: Callable[[], Column]

    def start(self, totals: DataFrame, target: StreamTarget) -> StreamingQuery:
        """Start upserting each micro-batch's updated groups into the table."""

        def get_latest_totals(df: DataFrame) -> DataFrame:
            return max_row_per_key(df, self.keys, [self.counter])

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table = self.table(batch_df.sparkSession, target.output_folder)
            # The merge reads its input several times. Cache it so the state is only updated once.
            with cached(batch_df):
                table.merge(batch_df, get_latest_totals)

        return target.for_each_batch(totals, upsert_batch, mode="update")

    def read(self, spark: SparkSession, output_folder: str) -> DataFrame:
        """Read the totals as of the last completed micro-batch."""
        return self.table(spark, output_folder).read()

    def table(self, spark: SparkSession, folder: str) -> StoredTable:
        """Open the table in a job's output folder."""
        schema = StructType.fromDDL(self.schema)
        return StoredTable(spark, folder, schema, self.partition(), self.keys)


def stream_deliveries(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, using an explicit schema.

    A null source_file is filled with the name of the input file or its ``.parquet`` parent folder.
    """
    batch_bytes = max_bytes_per_batch or MAX_BYTES_PER_BATCH
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Braces make even a plain name a glob, which the file source needs to accept a single file.
    df = reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")
    if SOURCE_FILE not in schema.names:
        return df
    parent = input_path_segment(2)
    source_name = F.coalesce(
        SOURCE_FILE, F.when(parent.endswith(".parquet"), parent), input_path_segment(1)
    )
    return df.withColumn(SOURCE_FILE, source_name)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables as a stream."""
    return stream_deliveries(spark, tables_dir, TABLE_SCHEMAS[name], f"{name}.parquet")
