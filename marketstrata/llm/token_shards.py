"""Write a corpus as compressed shards of token ids in document order, and read it back.

Documents are range-partitioned by id and streamed into shard files (see ``shard_format``). Each task attempt uses
unique file names, and the Parquet ``manifest``, which Spark commits last, lists only the files of successful
attempts. Losing an executor can therefore leave an orphan file, but cannot drop or duplicate a document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketstrata.llm.arrays import slice_by_size
from marketstrata.llm.corpus import read_documents, get_tokenizer_path
from marketstrata.llm.encoding import DocumentEncoder, id_bytes
from marketstrata.llm.shard_format import ShardLayout, ShardReader, ShardWriter
from marketstrata.llm.tasks import (
    BATCH_BYTES,
    iter_document_chunks,
    select_ids_and_texts,
    cache_per_worker,
)
from marketstrata.operators.ranking import add_running_totals
from marketstrata.storage import files
from marketstrata.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_IDS_PER_BATCH = 2 << 20


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_OF_DOCUMENT,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    shard_ids: int = 1 << 26,
    level: int = 1,
) -> None:
    """Tokenize documents with a ``tokenizers`` file and write them, by ascending id, to a new dataset in ``folder``.

    Each document ends with ``end_id``, so a null or empty text encodes to that id alone. Planes are ``plane_bits``
    wide (8 or 1) and compressed at the given Zstandard ``level``. A shard holds whole documents and rolls over once
    it has at least ``shard_ids`` tokens. Null ids sort first; rows with duplicate ids are all written, ordered by text
    hash. Empty input produces an empty manifest. ``folder`` must be accessible to both Spark and Arrow.
    """
    if plane_bits not in (1, 8):
        raise ValueError("A plane holds either 1 or 8 bits of each id.")
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards.")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    layout = ShardLayout(
        id_bytes(Tokenizer.from_str(tokenizer_json), end_id), plane_bits, block_ids
    )
    get_encoder = cache_per_worker(
        spark, lambda: DocumentEncoder(tokenizer_json, end_id)
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        chunks = iter_document_chunks(batches, BATCH_BYTES)
        for shard_index, first_chunk in enumerate(chunks):
            file_name = (
                f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tok"
            )
            with file_system.open_output_stream(f"{path}/{file_name}") as sink:
                shard = ShardWriter(sink, layout, level)
                for doc_ids, texts in chain([first_chunk], chunks):
                    shard.add(doc_ids, get_encoder()(texts))
                    if shard.n_tokens >= shard_ids:
                        break
                shard.finish()
            stats = {"n_documents": shard.n_documents, "n_tokens": shard.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "number": shard_index,
                        "file": file_name,
                        **stats,
                    }
                ]
            )

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_documents = (
        select_ids_and_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_stats = sorted_documents.mapInArrow(
        write_partition,
        "task long, number long, file string, n_documents long, n_tokens long",
    )
    with scratch_scope():
        totals = {"end": F.col("n_tokens")}
        manifest = add_running_totals(
            materialize(shard_stats),
            F.shiftright("task", 10),
            ["task", "number"],
            totals,
        )
        start_offset = (F.col("end") - F.col("n_tokens")).alias("start")
        manifest.select("file", start_offset, "n_tokens", "n_documents").write.parquet(
            f"{folder}/manifest"
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``.

    The ids are packed as little-endian unsigned 32-bit integers. A corrupt or truncated shard raises an error.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                shard = ShardReader(source)
                starts, ends = shard.bounds[:-1], shard.bounds[1:]
                for chunk in slice_by_size(ends - starts, _IDS_PER_BATCH):
                    offsets = shard.bounds[chunk.start : chunk.stop + 1]
                    ids = shard.ids(int(offsets[0]), int(offsets[-1])).astype(
                        "<u4", copy=False
                    )
                    buffers = [
                        None,
                        pa.py_buffer((4 * (offsets - offsets[0])).astype("int32")),
                        pa.py_buffer(ids),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[chunk],
                            "start": entry["start"] + starts[chunk],
                            "n_tokens": ends[chunk] - starts[chunk],
                            "ids": pa.Array.from_buffers(
                                pa.binary(), len(offsets) - 1, buffers
                            ),
                        }
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def export_tokens(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read them back to return each document's offset, token count and checksum.

    If ``folder`` is omitted, the shards are written to shared scratch space and kept until the application ends.
    """
    spark = documents.sparkSession
    folder = folder or create_scratch_folder(spark)
    write_token_shards(
        documents, folder, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole corpus as token shards and return an index of the stored documents."""
    return export_tokens(read_documents(spark, data_dir))
