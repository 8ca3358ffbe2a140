"""Parquet tables with atomic replace, append and merge (upsert) operations.

Spark's overwrite mode deletes the old rows before writing the new ones. Here every write goes to a
new numbered folder (a part) instead, and is committed by creating an empty marker file next to it::

    part-000001/   part-000001.replace
    part-000002/                                      interrupted write: ignored
    part-000003/   part-000003.merge-order_id.17      merged on order_id, input applied up to position 17
    part-000004/   part-000004.merge-order_id.18
    part-000005/   part-000005.merge-order_id.18~3    compaction of the parts from 3 onward

The rows and the input position are committed together, so a batch that is replayed after a restart
can be detected. A process only deletes superseded parts that it wrote itself.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstrata.operators.joins import SKEW_SPLIT_HINT
from marketstrata.session import enable_skew_join_optimization
from marketstrata.storage import files

REPLACE = "replace"
APPEND = "append"
MERGE = "merge"

# Each part adds read overhead, so the newest parts are compacted when the active count exceeds this limit.
MOST_LIVE_PARTS = 16

_PART_FOLDER_PATTERN = re.compile(r"part-(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(
    r"part-(?P<number>\d+)\.(?P<mode>replace|append|merge)(?P<key>(-\w+)*)(\.(?P<position>-?\d+))?(~(?P<folds>\d+))?"
)

# Part folders that this process has created and not yet deleted, keyed by table path and then by part path.
_MANAGED_PART_FOLDERS: defaultdict[str, dict[str, files.ManagedFolder]] = defaultdict(
    dict
)


@dataclass(frozen=True)
class Part:
    """A committed write. It replaces any earlier parts numbered ``supersedes`` or higher."""

    path: str
    number: int
    mode: str
    key: Sequence[str]
    position: int | None
    supersedes: int


def _get_active_parts(parts: Sequence[Part]) -> list[Part]:
    active_parts: list[Part] = []
    for part in parts:
        active_parts = [
            *(
                previous
                for previous in active_parts
                if previous.number < part.supersedes
            ),
            part,
        ]
    return active_parts


def _build_snapshot_query(
    parts: Sequence[Part], columns: Sequence[str], relations: Sequence[str]
) -> str:
    """Build SQL that selects the rows of ``parts`` not replaced by a later merge, given one relation name per part."""
    key_columns = [
        f"`{column}`"
        for column in next(part.key for part in parts if part.mode == MERGE)
    ]
    select_list = ", ".join(f"`{column}`" for column in columns)
    scans = [
        f"SELECT {select_list}, {part.number} AS _part FROM {name}"
        for part, name in zip(parts, relations)
    ]
    merge_scans = [scan for scan, part in zip(scans, parts) if part.mode == MERGE]
    return f"""
        SELECT {select_list} FROM ({" UNION ALL ".join(scans)}) AS stored
        LEFT ANTI JOIN (
            SELECT {SKEW_SPLIT_HINT} {", ".join(key_columns)}, max(_part) AS _last_merge
            FROM ({" UNION ALL ".join(merge_scans)}) GROUP BY ALL
        ) AS merged
        ON {" AND ".join(f"stored.{column} <=> merged.{column}" for column in key_columns)} AND _part < _last_merge
    """


class PartFolder:
    """A folder of numbered parts and their commit markers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]

    def new_part(self) -> str:
        """Return the next part path, unused by any committed or uncommitted write."""
        matches = map(_PART_FOLDER_PATTERN.match, files.list_dir(self.spark, self.path))
        return f"{self.path}/part-{max((int(match[1]) for match in matches if match), default=0) + 1:06d}"

    def publish(
        self,
        part: str,
        mode: str = REPLACE,
        position: int | None = None,
        key: Sequence[str] = (),
        supersedes: int = 0,
    ) -> None:
        """Commit a fully written part. If ``supersedes`` is set, it replaces the parts from that number onward."""
        suffix = "." + "-".join([mode, *key])
        suffix += "" if position is None else f".{position}"
        suffix += f"~{supersedes}" if supersedes else ""
        managed_folders = _MANAGED_PART_FOLDERS[self.path]
        if part in managed_folders:
            managed_folders[part].mark(suffix)
        else:
            files.create_marker(self.spark, part + suffix)
        if len(managed_folders) > 2 and (supersedes or mode == REPLACE):
            self._remove_own_superseded_parts()

    def _remove_own_superseded_parts(self) -> None:
        """Delete this process's superseded parts, retaining the previous snapshot for in-flight readers."""
        parts = self.published_parts()
        managed_folders = _MANAGED_PART_FOLDERS[self.path]
        parts_with_position = [part for part in parts if part.position is not None]
        retained_paths = {
            part.path
            for part in (
                *_get_active_parts(parts[:-1]),
                parts[-1],
                *parts_with_position[-1:],
            )
        }
        for part in parts:
            if part.path in managed_folders and part.path not in retained_paths:
                managed_folders.pop(part.path).remove()

    def published_parts(self) -> list[Part]:
        """Return all committed parts that still exist, oldest first."""
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch, files.list_dir(self.spark, self.path)
            ),
        )
        return [
            Part(
                path=f"{self.path}/part-{marker['number']}",
                number=int(marker["number"]),
                mode=marker["mode"],
                key=marker["key"].split("-")[1:],
                position=int(marker["position"]) if marker["position"] else None,
                supersedes=(
                    0
                    if marker["mode"] == REPLACE
                    else int(marker["folds"] or marker["number"])
                ),
            )
            for marker in sorted(markers, key=lambda marker: int(marker["number"]))
        ]

    def live_parts(self) -> list[Part]:
        """Return the active parts, which make up the current snapshot."""
        return _get_active_parts(self.published_parts())

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded and uncommitted parts, which are safe to delete while no job is running."""
        active_paths = {part.path for part in self.live_parts()}
        folder_names = filter(
            _PART_FOLDER_PATTERN.fullmatch, files.list_dir(self.spark, self.path)
        )
        return sorted({f"{self.path}/{name}" for name in folder_names} - active_paths)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.published_parts())


class StoredTable(PartFolder):
    """A Parquet table. ``key`` lists the columns that :meth:`merge` matches rows on."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._declared_schema: StructType | None = None
        self._written_schemas: dict[str, StructType] = {}

    def declare(self, schema: StructType) -> None:
        """Declare a schema so that reads before the first write return an empty DataFrame instead of failing."""
        self._declared_schema = schema

    def position(self) -> int | None:
        """Return the last committed input position: a batch ID or a load time, depending on the writer."""
        positions = [
            part.position
            for part in self.published_parts()
            if part.position is not None
        ]
        return positions[-1] if positions else None

    def has_applied(self, position: int) -> bool:
        """Return whether the batch ending at ``position`` has already been committed."""
        last_position = self.position()
        return last_position is not None and position <= last_position

    def has_merges(self) -> bool:
        """Return whether any active part is a merge, so the files may hold stale rows that :meth:`read` filters out."""
        return any(part.mode == MERGE for part in self.live_parts())

    def write_unpublished(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new uncommitted part, not yet visible to readers, and return its path."""
        part_path = self.new_part()
        _MANAGED_PART_FOLDERS[self.path][part_path] = files.ManagedFolder(
            self.spark, part_path
        )
        rows.write.mode("append").parquet(part_path)
        recent_schemas = list(self._written_schemas.items())[-MOST_LIVE_PARTS:]
        self._written_schemas = dict(
            [*recent_schemas, (part_path, rows.schema.toNullable())]
        )
        return part_path

    def read_unpublished(self, part_path: str) -> DataFrame:
        """Read a part written by :meth:`write_unpublished`."""
        return self._scan([part_path])

    def replace(self, rows: DataFrame, position: int | None = None) -> None:
        """Atomically overwrite the table with ``rows``. Readers see the previous snapshot until the commit."""
        self.publish(self.write_unpublished(rows), REPLACE, position)

    def append(self, rows: DataFrame, position: int | None = None) -> None:
        """Append ``rows``, which may add new columns to the schema."""
        self.publish(self.write_unpublished(rows), APPEND, position)
        self._fold_newest_parts()

    def merge(self, rows: DataFrame, position: int | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows with the same key, using null-safe equality.

        This is merge-on-read: only ``rows`` are written, and the rows they replace are filtered out at read time.
        """
        self.publish_merge(self.write_unpublished(rows), position)

    def publish_merge(self, part_path: str, position: int | None = None) -> None:
        """Run the commit step of :meth:`merge`, for writers that must finish other work before committing."""
        if not self.key:
            raise ValueError(
                f"The table at {self.path} must be opened with a key to take merges"
            )
        self.publish(part_path, MERGE if self.exists() else REPLACE, position, self.key)
        self._fold_newest_parts()

    def _fold_newest_parts(self) -> None:
        """Compact the newest parts when there are too many active parts.

        Compaction starts at the first part that is no larger than all later parts combined, so that small batches
        do not rewrite a large history.
        """
        parts = self.live_parts()
        if len(parts) <= MOST_LIVE_PARTS:
            return
        sizes = [files.total_bytes(self.spark, part.path) for part in parts]
        candidate_indices = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        start_index = next(candidate_indices, len(parts) - 2)
        latest_part = parts[-1]
        if start_index == 0 or any(
            part.mode != latest_part.mode for part in parts[start_index:]
        ):
            self.compact()
        else:
            compacted_path = self.write_unpublished(self._rows_of(parts[start_index:]))
            self.publish(
                compacted_path,
                latest_part.mode,
                self.position(),
                latest_part.key,
                parts[start_index].number,
            )

    def compact(self) -> None:
        """Rewrite the current snapshot as a single part."""
        self.replace(self.read(), self.position())

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable and unchanged until the table has been rewritten twice."""
        parts = self.live_parts()
        if not parts and self._declared_schema is not None:
            return self.spark.read.schema(self._declared_schema).parquet()
        if not parts:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._rows_of(parts)

    def merged_query(self) -> str:
        """Return SQL that reads the current snapshot from the Parquet files. Requires :meth:`has_merges` to be true."""
        parts = self.live_parts()
        relations = ["parquet.`" + part.path.replace("`", "``") + "`" for part in parts]
        return _build_snapshot_query(
            parts, self._scan([parts[0].path]).columns, relations
        )

    def _rows_of(self, parts: Sequence[Part]) -> DataFrame:
        if all(part.mode != MERGE for part in parts):
            return self._scan([part.path for part in parts])
        enable_skew_join_optimization(self.spark)
        part_dfs = {
            f"part_{index}": self._scan([part.path]) for index, part in enumerate(parts)
        }
        query = _build_snapshot_query(
            parts, part_dfs["part_0"].columns, [f"{{{name}}}" for name in part_dfs]
        )
        return self.spark.sql(query, **part_dfs)

    def _scan(self, part_paths: Sequence[str]) -> DataFrame:
        """Read parts, reusing the cached schema of those written by this instance to avoid a schema inference job."""
        first_schema, *other_schemas = map(self._written_schemas.get, part_paths)
        reader = self.spark.read.option("mergeSchema", bool(other_schemas))
        if first_schema is not None and all(
            schema == first_schema for schema in other_schemas
        ):
            reader = reader.schema(first_schema)
        return reader.parquet(*part_paths)
