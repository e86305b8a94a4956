import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelloop.llm import tokenizing
from labelloop.llm.arrays import quick_hashes
from labelloop.llm.queries import token_file_index
from labelloop.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from labelloop.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

WORD_BPE = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
BYTE_BPE = WORD_BPE.with_name("byte_bpe_50k.json")


def expected_rows(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        ), token_ids
        offset += len(token_ids)


@pytest.mark.parametrize("n_ids", [0, 1, 2, 511, 513, 20_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, MAX_VOCABULARY])
def test_blocks_round_trip(n_ids, vocabulary):
    rng = np.random.default_rng(n_ids)
    for token_ids in (
        rng.integers(vocabulary, size=n_ids),
        np.full(n_ids, vocabulary - 1),
    ):
        assert (
            decode_block(encode_block(token_ids, vocabulary)).tolist()
            == token_ids.tolist()
        )


@pytest.mark.parametrize(
    ("order", "period", "most_bits"),
    [
        (0, None, 3.4),
        (1, list(range(1000)), 0.5),
        (2, [0, 0, 1, 0, 2, 1, 1, 2, 2], 0.3),
    ],
)
def test_compression_uses_each_context_order(order, period, most_bits):
    random_ids = np.random.default_rng(0).integers(8, size=100_000)
    token_ids = np.resize(period, 100_000) if order else random_ids
    assert 8 * len(encode_block(token_ids, 1000)) / len(token_ids) < most_bits


def test_block_encoding_is_deterministic():
    assert zlib.crc32(encode_block(np.arange(50_000) ** 2 // 7 % 23, 23)) == 1489031112


def test_detects_corrupt_blocks():
    block = encode_block(np.random.default_rng(0).integers(500, size=3000), 500)
    # Simulate corruption by flipping a single bit or truncating the block.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 0x40]) + block[i + 1 :]
        for i in (0, 5, 9, 13, 16, 900)
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-4], block[:10]):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError):
        encode_block(np.array([3, 10]), 10)


def test_word_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 40)
    encoder = tokenizing.TextEncoder(WORD_BPE.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    assert encoder.by_word
    edge_cases = st.sampled_from(
        [" ", "\n", "\x0b", "\x1c", "́", "'s", "~", "Σ", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), min_size=1)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_tokenizer()


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokenizing, "quick_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = tokenizing.TextEncoder(WORD_BPE.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(WORD_BPE))
    for text in (prose(1, 50), prose(2, 50), prose(1, 80)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [expected]


def test_word_hash_is_independent_of_array_position():
    words = sorted({"", "a", "a\x00", "abcdefgh", "abcdefghi", *prose(1, 500).split()})
    hashes = quick_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert quick_hashes(pa.array(["before", *words[::-1]])[1:]).tolist() == hashes[::-1]


@pytest.mark.parametrize(
    ("tokenizer_file", "end_id"), [(WORD_BPE, 1), (BYTE_BPE, 70_000)]
)
def test_token_files_contain_all_rows_in_doc_id_order(
    spark, tmp_path, tokenizer_file, end_id
):
    rows = EDGE_CASE_ROWS + [(i * 7 % 200, prose(i, i)) for i in range(200)]
    output_path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows),
        output_path,
        str(tokenizer_file),
        end_id,
        block_ids=20_000,
    )
    assert spark.read.parquet(output_path).count() > 3
    assert_same_rows(
        read_token_files(spark, output_path).collect(),
        expected_rows(rows, tokenizer_file, end_id),
    )


def test_token_offsets_are_contiguous_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i * 7 % 90, prose(i, 9)) for i in range(90)]
    output_path = tmp_path / "tokens"
    write_token_files(documents(session, rows), str(output_path), str(WORD_BPE), 1)
    assert len(list(output_path.glob("part-*"))) > 3
    assert_same_rows(
        read_token_files(spark, str(output_path)).collect(),
        expected_rows(rows, WORD_BPE, 1),
    )


def test_blank_documents_produce_only_end_tokens(spark, tmp_path):
    output_path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, [(1, None), (2, ""), (3, " ")]), output_path, str(WORD_BPE), 1
    )
    assert [row.ids for row in read_token_files(spark, output_path).collect()] == [
        [1]
    ] * 3


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), str(WORD_BPE), 1)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    table = pq.read_table(sample_dir / "documents.parquet").to_pydict()
    expected = expected_rows(zip(table["doc_id"], table["text"]), WORD_BPE, 1)
    assert_same_rows(
        token_file_index(spark, str(sample_dir)).collect(), [r[:4] for r in expected]
    )
