"""Tests that token shards return exactly the IDs produced by tokenizing each full text."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketstrata.llm import token_shards
from marketstrata.llm.corpus import get_tokenizer_path
from marketstrata.llm.encoding import DocumentEncoder
from marketstrata.llm.shard_format import (
    ShardLayout,
    ShardReader,
    ShardWriter,
    encode_planes,
)
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support.comparing import to_sorted_rows
from tests.support.inputs import read_rows

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85  ́'ΣİsS9.📦中",
    "word",
    "Word",
    "J\u030c",
    ",",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module", params=[token_shards.TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    encoder = DocumentEncoder(tokenizer_json, 1)
    assert encoder.word_by_word == (request.param == token_shards.TOKENIZER_FILE)
    return encoder, Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(token_shards.TOKENIZER_FILE))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def serialize_shard(documents, layout):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, layout, level=1)
    for doc_id, token_ids in enumerate(documents):
        writer.add(pa.array([doc_id]), pa.array([token_ids], pa.list_(pa.uint32())))
    writer.finish()
    return sink.getvalue().to_pybytes()


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
@settings(deadline=None)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected_ids


def test_encode_planes_groups_by_byte_or_bit_position():
    token_ids = np.array([0x0101, 0x0202, 0x0003])
    assert encode_planes(token_ids, ShardLayout(2, 8, 4)).tolist() == [
        [1, 2, 3],
        [1, 2, 0],
    ]
    assert encode_planes(token_ids, ShardLayout(2, 1, 4)).ravel().tolist() == [
        0b101,
        0b110,
        *[0] * 6,
        0b001,
        0b010,
        *[0] * 6,
    ]


@pytest.mark.parametrize("id_bytes", [2, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("block_ids", [1, 10, 13, 1000])
def test_shard_supports_random_access_by_document(id_bytes, plane_bits, block_ids):
    rng = np.random.default_rng(0)
    documents = [
        rng.integers(0, 256**id_bytes, length).tolist() for length in (1, 9, 10, 35, 5)
    ]
    reader = ShardReader(
        pa.BufferReader(
            serialize_shard(documents, ShardLayout(id_bytes, plane_bits, block_ids))
        )
    )
    assert reader.doc_ids.to_pylist() == [0, 1, 2, 3, 4]
    assert [
        reader.ids(*reader.bounds[i : i + 2].tolist()).tolist() for i in range(5)
    ] == documents


def test_reader_rejects_truncated_shard_and_corrupted_frame():
    shard = serialize_shard([list(range(100))], ShardLayout(2, 8, 64))
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-1]))
    # Deliberately corrupt one byte in the first frame.
    corrupted_reader = ShardReader(
        pa.BufferReader(shard[:20] + bytes([shard[20] ^ 1]) + shard[21:])
    )
    with pytest.raises(zstandard.ZstdError):
        corrupted_reader.ids(0, 10)
    assert corrupted_reader.ids(64, 66).tolist() == [64, 65]


def test_edge_case_rows_round_trip_in_id_order_ignoring_orphan_files(
    spark, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_shards, "BATCH_BYTES", 300)
    rows = make_edge_case_rows() + [
        (1000 - seed, generate_text(seed, 30)) for seed in range(40)
    ]
    shard_dir = tmp_path / "token shards"
    tokenizer_path = get_tokenizer_path(token_shards.TOKENIZER_FILE)
    documents_df = make_documents_df(spark, rows)
    token_shards.write_token_shards(
        documents_df,
        str(shard_dir),
        tokenizer_path,
        plane_bits=1,
        block_ids=500,
        shard_ids=700,
    )
    assert len(list(shard_dir.glob("*.tok"))) > 4
    (shard_dir / "shard-000000-0000-lost.tok").write_bytes(b"what a lost executor left")

    stored_rows = (
        token_shards.read_token_shards(spark, str(shard_dir)).orderBy("start").collect()
    )
    assert to_sorted_rows(
        [(row.doc_id, row.ids) for row in stored_rows]
    ) == to_sorted_rows([(row[0], ids_of(row[1]).tobytes()) for row in rows])
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(documents_df, str(shard_dir), tokenizer_path)


def test_sample_corpus_round_trips_through_shards(spark, sample_dir, ids_of):
    expected_rows, offset = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = ids_of(row["text"])
        expected_rows.append(
            (row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        )
        offset += len(token_ids)
    assert (
        to_sorted_rows(token_shards.token_shard_index(spark, sample_dir))
        == expected_rows
    )
