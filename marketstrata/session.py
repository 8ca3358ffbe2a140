"""Create and configure the Spark session used by the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Lets adaptive query execution (AQE) split skewed join partitions even if that introduces an extra shuffle.
_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Parquet decompresses to several times its size, so this keeps a shuffle partition to a few hundred megabytes.
_INPUT_BYTES_PER_PARTITION = 128 << 20
_MAX_PARTITIONS = 200_000

_DEFAULT_SETTINGS = {
    # Capturing the Python call site of every column expression would take longer than many small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("marketstrata").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, even at the cost of an extra shuffle, unless it is already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the input size, unless a count is already configured.

    AQE coalesces small partitions, but it never splits the partitions of an aggregation.
    """
    if all(
        spark.conf.get(key, None) is None
        for key in (_SHUFFLE_PARTITIONS_CONF, _INITIAL_PARTITIONS_CONF)
    ):
        num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        spark.conf.set(
            _INITIAL_PARTITIONS_CONF,
            max(num_partitions, 2 * spark.sparkContext.defaultParallelism),
        )
