"""Track which loads a job has applied. A position is a load timestamp in microseconds since the Unix epoch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.frames import union_all
from marketstrata.sources.declarations import LOADED_AT
from marketstrata.sources.inputs import RawTableReader
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import AUDIT, Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_load_position(timestamp: datetime) -> int:
    """Convert a timezone-aware ``timestamp`` to the position just before any loads at that time."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def is_loaded_before(position: int) -> Column:
    """Return a predicate for raw rows loaded before ``position``. It supports Parquet row group pruning."""
    return F.col(LOADED_AT) < F.timestamp_micros(F.lit(position))


def get_raw_layer_as_of(read_raw: RawTableReader, position: int) -> RawTableReader:
    """Return a raw layer reader that includes only rows loaded before ``position``."""
    is_loaded = is_loaded_before(position)
    return lambda source: read_raw(source).filter(is_loaded)


def get_load_range(raw_tables: Iterable[DataFrame]) -> tuple[int, int]:
    """Return the half-open position range covering all loads of the tables, or (0, 0) if they are empty."""
    load_times = union_all(
        table.select(F.unix_micros(LOADED_AT).alias("at")) for table in raw_tables
    )
    start, end = load_times.agg(
        zero_if_null(F.min("at")), zero_if_null(F.max("at") + 1)
    ).first()
    return start, end


class LoadRange(NamedTuple):
    """A range of load positions, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int


class LoadLedger:
    """Audit table that tracks how many rows a job has applied per table and load.

    Rows in a load share a load timestamp but may arrive separately, and tables may lag behind each other, so a single
    high-water mark cannot track progress. Instead, a load is pending whenever it has more rows than were applied.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, tables: Mapping[str, DataFrame]
    ) -> None:
        """Snapshot the current row count of each load in ``tables``, reading only the load timestamp column."""
        self._applied = warehouse.table(AUDIT, name)
        loads = union_all(
            df.select(F.lit(name).alias("table_name"), LOADED_AT)
            for name, df in tables.items()
        )
        self._present = materialize(
            loads.groupBy("table_name", LOADED_AT).agg(F.count("*").alias("rows"))
        )
        self._applied.declare(self._present.schema)

    def is_new(self) -> bool:
        """Return True if nothing has been recorded yet."""
        return not self._applied.exists()

    def position(self) -> int:
        """Return the last recorded position, or 0 if there is none."""
        return self._applied.position() or 0

    def due(self) -> dict[str, LoadRange]:
        """Return the range of unapplied or partially applied loads for each table that has any."""
        load_position = F.unix_micros(LOADED_AT)
        pending_loads = self._present.join(
            self._applied.read(), self._present.columns, "left_anti"
        )
        pending_ranges = pending_loads.groupBy("table_name").agg(
            F.min(load_position), F.max(load_position) + 1
        )
        return {
            name: LoadRange(start, end) for name, start, end in pending_ranges.collect()
        }

    def record(self, position: int) -> None:
        """Mark all loads before ``position`` as applied. Call this only after their results are published."""
        self._applied.replace(
            self._present.filter(is_loaded_before(position)), position
        )
