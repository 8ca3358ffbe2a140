"""Read inputs as streams and run checkpointed streaming queries that can be stopped and resumed at any time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketstrata.session import is_local, temporary_settings
from marketstrata.sources.inputs import read_input_stream
from marketstrata.storage import files
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Held while the session config is temporarily overridden to start a single query.
_START_LOCK = Lock()

BatchHandler = Callable[[DataFrame, int], None]

# A query's state partition count is fixed at its first start, but clusters often start small and scale up.
STATE_PARTITIONS_CONF = "spark.marketstrata.statePartitions"
_MIN_CLUSTER_STATE_PARTITIONS = 1024
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the configured state or shuffle partition count, or a default based on the maximum cluster size."""
    if configured := spark.conf.get(STATE_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF, None
    ):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    max_executors = int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0"))
    max_cores = max_executors * int(spark.conf.get("spark.executor.cores", "1"))
    return max(cores, max_cores, _MIN_CLUSTER_STATE_PARTITIONS)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state partition count and any unset state store options, which a query copies at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with temporary_settings(
        spark,
        {**settings, _SHUFFLE_PARTITIONS_CONF: str(get_state_partition_count(spark))},
    ):
        yield


class Streams:
    """Runs streaming queries, storing their checkpoints in the same warehouse as their target tables.

    With a trigger ``interval`` such as "1 minute", queries run until stopped. Without one, they process all
    available data and terminate, and the next run resumes from the checkpoint.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        self.warehouse = warehouse
        self.interval = interval
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def start(self, table: StoredTable, writer: DataStreamWriter) -> None:
        """Start or resume the streaming query that writes to ``table``.

        Raises if the checkpoint was lost: batch IDs would restart, and the table would skip them as already applied.
        """
        checkpoint = f"{self.warehouse.root}/checkpoints/{table.name}"
        if table.position() is not None and not files.exists(table.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone; restore it, or set {table.path} aside to start over"
            )
        with _START_LOCK, _use_state_defaults(self.warehouse.spark):
            self._queries.append(
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )

    def append_to(self, table: StoredTable, stream_df: DataFrame) -> None:
        """Append every row that the stream emits to ``table`` exactly once."""
        self._write(table, stream_df, "append", table.append)

    def merge_into(self, table: StoredTable, aggregated_df: DataFrame) -> None:
        """Upsert a streaming aggregate into ``table``, writing only the groups that changed in each batch."""
        self._write(table, aggregated_df, "update", table.merge)

    def _write(
        self,
        table: StoredTable,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: BatchHandler,
    ) -> None:
        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_applied(batch_id):
                # A batch replayed after a restart must still be executed, or its state would not be committed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)
            self.warehouse.publish_table(table)

        table.declare(stream_df.schema)
        self.start(
            table,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                write_idempotently
            ),
        )

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. They can be resumed without data loss."""
        while self._queries:
            self._queries.pop().stop()


def run_streaming_job(
    start_queries: Callable[..., StoredTable],
    input_names: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    interval: str | None,
) -> DataFrame:
    """Call ``start_queries`` with a runner and the input streams, await termination, and read the target table."""
    streams = Streams(warehouse or Warehouse.trial(spark), interval)
    table = start_queries(
        streams, *(read_input_stream(spark, data_dir, name) for name in input_names)
    )
    streams.wait()
    return table.read()
