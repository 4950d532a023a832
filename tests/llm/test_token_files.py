"""Tests that token ids round-trip losslessly through token files and that corruption is detected."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakesift.llm.queries import stored_token_ids, load_word_vocabulary
from lakesift.llm.rans import PRECISION, RansCoder, CorruptBlockError, scale_frequencies
from lakesift.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    corpus,
    sort_rows,
    prose,
    load_sample_rows,
)

ROWS = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id, 50)) for doc_id in range(60, 0, -1))]


def build_coder(ids):
    token_ids, counts = np.unique(ids, return_counts=True)
    return RansCoder(token_ids, scale_frequencies(counts))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "store"
    write_token_files(
        corpus(spark, ROWS), load_word_vocabulary(1), str(path), block_tokens=1000
    )
    return path


@pytest.mark.parametrize("n_tokens", [1, 255, 257, 10_000, 2_400_001])
@pytest.mark.parametrize("n_symbols", [1, 2, 200_000])
def test_decodes_any_slice_of_a_block(n_tokens, n_symbols):
    ids = np.random.default_rng(n_tokens).zipf(1.3, n_tokens) % n_symbols
    coder = build_coder(ids)
    encoded = coder.encode(ids)
    for start, stop in [
        (0, n_tokens),
        (n_tokens - 1, n_tokens),
        (n_tokens // 2, n_tokens * 9 // 10 + 1),
    ]:
        assert np.array_equal(
            coder.decode(encoded, n_tokens, start, stop), ids[start:stop]
        )


def test_encoded_size_is_near_entropy_and_corruption_is_detected():
    ids = np.random.default_rng(0).zipf(1.2, 2_400_000) % 5000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    coder = build_coder(ids)
    encoded = coder.encode(ids)
    assert (
        encoded.words.nbytes * 8
        < 1.005 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )
    encoded.words[5] ^= 1 << 31
    with pytest.raises(CorruptBlockError):
        coder.decode(encoded, len(ids), 0, 10)
    assert np.array_equal(
        coder.decode(encoded, len(ids), 1_200_000, len(ids)), ids[1_200_000:]
    )


def test_rare_tokens_keep_nonzero_frequency_after_scaling():
    assert scale_frequencies(np.array([1, 10**14, 1])).tolist() == [
        1,
        2**PRECISION - 2,
        1,
    ]


def test_sample_documents_round_trip_in_doc_id_order(spark, sample_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_rows(sample_dir)):
        ids = [*encode(text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        start += len(ids)
    assert sorted(map(tuple, stored_token_ids(spark, sample_dir).collect())) == expected


def test_edge_case_rows_round_trip(spark, store, encode):
    result_rows = read_token_files(spark, str(store)).orderBy("start").collect()
    expected = [
        (doc_id, token_ids_to_bytes([*encode(text), 1])) for doc_id, text in ROWS
    ]
    assert sort_rows((row.doc_id, row.ids) for row in result_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in result_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in result_rows] == np.cumsum(
        [0, *(row.n_tokens for row in result_rows[:-1])]
    ).tolist()


def test_doc_id_range_read_matches_filtered_full_scan(spark, store):
    expected = (
        read_token_files(spark, str(store)).where("doc_id BETWEEN 0 AND 23").collect()
    )
    assert sort_rows(
        read_token_files(spark, str(store), between=(0, 23)).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "damaged, message",
    [("blocks", "checksum"), ("frequencies", "another frequency table")],
)
def test_reading_corrupted_store_raises(spark, store, tmp_path, damaged, message):
    # Write a deliberately corrupted copy of the store.
    blocks = pq.read_table(store / "blocks").to_pydict()
    frequencies = pq.read_table(store / "frequencies").to_pydict()
    if damaged == "blocks":
        blocks["block"][0] = (
            blocks["block"][0][:40] + b"\xff\xfe" + blocks["block"][0][42:]
        )
    else:
        frequencies["frequency"].reverse()
    for name, columns in {
        "blocks": {"block": blocks["block"]},
        "frequencies": frequencies,
    }.items():
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "part.parquet")
    with pytest.raises(Exception, match=message):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_writes_empty_store(spark, tmp_path):
    write_token_files(corpus(spark, []), load_word_vocabulary(1), f"{tmp_path}/store")
    assert read_token_files(spark, f"{tmp_path}/store").collect() == []
