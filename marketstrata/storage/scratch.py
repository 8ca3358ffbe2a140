"""Materialize intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from marketstrata.operators.frames import named
from marketstrata.session import is_local
from marketstrata.storage.files import TemporaryFolder

# Small row groups let many tasks read one file in parallel, and limit memory use for rows with long strings.
_ROW_GROUP_BYTES = 16 << 20

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="marketstrata-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _create_local_temp_folder()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this block when the block exits, rather than on application exit."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the active :func:`scratch_scope`, or else the application, exits."""
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/marketstrata")
    if cleanup_stack := _SCOPE.get():
        cleanup_stack.callback(folder.remove)
    return folder.path


def materialize(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage and gives Spark accurate size statistics, so a downstream join
    broadcasts the result if and only if it is small.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    writer = rows.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy(*partition_columns).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and return the result with the given aggregate metrics computed over it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(*named(metrics)).first().asDict()
