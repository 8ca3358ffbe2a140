"""Landing zone access and pre-load checks for delivered CSV files.

Files are stored either as plain CSV, at the top level or in one subdirectory per drop, or packed into the
``csv_files`` Parquet table with one row per file, which avoids storing millions of small files.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.jobs import job
from marketstrata.operators.frames import create_literal_df, union_all
from marketstrata.sources.declarations import SOURCES
from marketstrata.sources.delivery import Delivery
from marketstrata.sources.inputs import (
    DELIVERED_FILES,
    input_path,
    read_input_stream,
    read_input,
)
from marketstrata.sources.inspection import (
    build_drop_report,
    build_header_report,
    inspect_files,
    resolve_target_table,
)
from marketstrata.sources.large_files import BYTE_ORDER_MARK, inspect_lines
from marketstrata.storage import files
from marketstrata.storage.scratch import materialize

# A micro-batch's paths are collected to the driver. Files beyond this limit are deferred to the next batch.
_FILES_PER_BATCH = 1000
_FILES_PER_LISTING_PAGE = 100_000

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _decode_url_path(url_part: Column | str) -> Column:
    """Percent-decode part of a file URL, preserving ``+``, which form decoding would convert to a space."""
    return F.url_decode(F.replace(url_part, F.lit("+"), F.lit("%2B")))


class Landing(ABC):
    """Base class for accessing delivered files. ``file_filter`` is a predicate on ``file_name`` and ``arrived_at``."""

    @abstractmethod
    def inspect(self, file_filter: Column | str = "true") -> DataFrame:
        """Validate the current files and split them into blocks, as in :func:`inspect_files`."""

    @abstractmethod
    def arriving_files(self) -> DataFrame:
        """Return a streaming DataFrame with one row per incoming file."""

    @abstractmethod
    def inspect_arrived(self, batch: DataFrame) -> DataFrame:
        """Like :meth:`inspect`, for one micro-batch of :meth:`arriving_files`."""

    def inspect_unstreamed(self) -> DataFrame | None:
        """Inspect the files that :meth:`arriving_files` skips, or return None if it never skips any."""
        return None

    def files(self) -> DataFrame:
        """Return one row per file, with its status and header."""
        return self.inspect().filter("is_first")

    def report(self) -> DataFrame:
        """Run :func:`build_drop_report`, materializing the inspection results first because it reads them twice."""
        return build_drop_report(
            materialize(
                self.files().select("drop_id", "file_name", "status", "record_count")
            )
        )

    def delivery(self, file_filter: Column | str = "true") -> Delivery:
        """Return the current files as a :class:`Delivery`, ready to load."""
        return Delivery(self.inspect(file_filter))


class TableLandingZone(Landing):
    """A landing zone backed by the ``csv_files`` table, with one row per file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def inspect(self, file_filter: Column | str = "true") -> DataFrame:
        return inspect_files(
            read_input(self._spark, self._path, DELIVERED_FILES).filter(file_filter)
        )

    def arriving_files(self) -> DataFrame:
        return read_input_stream(self._spark, self._path, DELIVERED_FILES)

    def inspect_arrived(self, batch: DataFrame) -> DataFrame:
        return inspect_files(batch)


class DirectoryLandingZone(Landing):
    """A landing zone backed by a directory tree. ``file_names`` maps source names to non-default file names."""

    def __init__(
        self, spark: SparkSession, path: str, file_names: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._path = files.qualify_path(spark, path)
        default_names = {source.name: source.file_name for source in SOURCES}
        if unknown_sources := sorted(file_names.keys() - default_names.keys()):
            raise ValueError(
                f"There are no sources named {unknown_sources}; choose from {sorted(default_names)}"
            )
        self._usual_names = {
            name: default_names[source] for source, name in file_names.items()
        }

    def inspect(self, file_filter: Column | str = "true") -> DataFrame:
        return self._inspect([self._path], self._listing(), file_filter)

    def arriving_files(self) -> DataFrame:
        """Stream file metadata only. A file must be fully written before it is given its final name."""
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=_FILES_PER_BATCH
        )
        file_stream = self._described(reader.load(_escape_glob(self._path)))
        return self._relative(file_stream).select(
            "path", "file_path", "file_size", "arrived_at"
        )

    def inspect_arrived(self, batch: DataFrame) -> DataFrame:
        """Inspect a micro-batch, collecting only its bounded list of paths. Executors read and split the files."""
        return self._inspect(
            [row.path for row in batch.select("path").collect()],
            batch.drop("path"),
            "true",
        )

    def inspect_unstreamed(self) -> DataFrame:
        """Inspect the files that Spark does not stream: empty files and those starting with ``_`` or ``.``."""
        is_skipped = (F.col("file_size") == 0) | F.col("file_path").rlike(
            r"(\A|/)[_.][^/]*\z"
        )
        return self._inspect_lineless(self._placed(self._listing().filter(is_skipped)))

    def _listing(self) -> DataFrame:
        """List ``file_path``, ``file_size`` and ``arrived_at`` for all files, materializing one page at a time."""
        entries = files.walk(self._spark, self._path)
        schema = "file_path string, file_size long, arrived_at long"
        pages = iter(lambda: list(islice(entries, _FILES_PER_LISTING_PAGE)), [])
        page_dfs = [
            materialize(create_literal_df(self._spark, page, schema).coalesce(1))
            for page in pages
        ]
        listing = union_all(page_dfs or [create_literal_df(self._spark, [], schema)])
        return listing.withColumn("arrived_at", F.timestamp_millis("arrived_at"))

    def _inspect(
        self, paths: Sequence[str], listing: DataFrame, file_filter: Column | str
    ) -> DataFrame:
        """Inspect files of any size by reading their lines in parallel. Unexpected files are never opened."""
        reader = self._spark.read.option("recursiveFileLookup", True)
        lines = self._described(
            reader.text([_escape_glob(path) for path in paths], lineSep="\n")
        )
        is_expected = F.col("file_name").isin([source.file_name for source in SOURCES])
        blocks = inspect_lines(lines.filter(is_expected).filter(file_filter))
        scanned = self._placed(self._relative(blocks)).withColumn(
            "table_name", resolve_target_table()
        )
        unscanned = (
            self._placed(listing)
            .filter(file_filter)
            .join(scanned.filter("is_first"), "file_path", "left_anti")
        )
        return union_all([scanned, self._inspect_lineless(unscanned)])

    @staticmethod
    def _inspect_lineless(listing: DataFrame) -> DataFrame:
        """Inspect files from metadata alone. An expected file with no lines is empty or only a byte-order mark."""
        is_bom_only = F.col("file_size") == len(BYTE_ORDER_MARK.encode())
        return inspect_files(
            listing.withColumn(
                "content", F.when(is_bom_only, BYTE_ORDER_MARK).otherwise("")
            )
        )

    def _described(self, df: DataFrame) -> DataFrame:
        """Add file metadata columns. Spark applies filters on these columns before opening a file."""
        return df.select(
            "*",
            "_metadata.file_path",
            "_metadata.file_size",
            self._usual_name(_decode_url_path("_metadata.file_name")).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )

    def _relative(self, df: DataFrame) -> DataFrame:
        """Convert ``file_path`` from a URL to a path relative to the landing directory."""
        base_dir = re.sub(_SCHEME_AND_HOST, "", self._path).rstrip("/")
        path = _decode_url_path(F.regexp_replace("file_path", _SCHEME_AND_HOST, ""))
        return df.withColumn("file_path", F.substr(path, F.lit(len(base_dir) + 2)))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Derive ``drop_id`` and ``file_name`` from a ``file_path`` relative to the landing directory."""
        return df.withColumns(
            {
                "drop_id": F.regexp_replace("file_path", r"/?[^/]*\z", ""),
                "file_name": self._usual_name(F.substring_index("file_path", "/", -1)),
            }
        )

    def _usual_name(self, file_name: Column) -> Column:
        name_mapping = F.create_map(
            *(F.lit(name) for pair in self._usual_names.items() for name in pair)
        )
        return (
            F.coalesce(name_mapping[file_name], file_name)
            if self._usual_names
            else file_name
        )


def open_landing(
    spark: SparkSession, path: str, file_names: Mapping[str, str] | None = None
) -> Landing:
    """Return the landing zone for the directory at ``path``, which must exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The landing folder {path} does not exist")
    if not files.exists(spark, input_path(path, DELIVERED_FILES)):
        return DirectoryLandingZone(spark, path, file_names or {})
    if file_names:
        raise ValueError(
            f"The files in {path} are packed and must have their usual names"
        )
    return TableLandingZone(spark, path)


@job
def check_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before loading that each drop contains all nine files and that each file can be parsed."""
    return open_landing(spark, data_dir).report()


@job
def normalize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's header fields to raw column names, flagging those that its source does not declare."""
    return build_header_report(open_landing(spark, data_dir).files())
