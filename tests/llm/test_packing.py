"""Tests that sequence packing places each token exactly once, minimizes padding and balances costs."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakesift.llm.packing import assemble_sequences, pack_balanced, pack_documents
from lakesift.llm.queries import packed_sequences, load_word_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    corpus,
    sort_rows,
    prose,
    load_sample_rows,
)


def cost(length):
    return length + length**2 / 10


def group_pieces(pieces, group_by, order_by):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: getattr(piece, order_by)):
        groups[getattr(piece, group_by)].append(piece)
    return groups


def sum_contiguous_lengths(pieces, offset_field):
    total = 0
    for piece in pieces:
        assert getattr(piece, offset_field) == total and piece.length > 0
        total += piece.length
    return total


def test_assigns_next_piece_to_lowest_cost_sequence_with_capacity():
    # After packing [6] and [4, 3], the first sequence has fewer tokens but costs more (36 vs. 25), so 2 goes to the second.
    placements = pack_balanced([6, 4, 3, 2], capacity=10, cost=lambda length: length**2)
    assert [(part.sequence, part.length) for part in placements] == [
        (0, 6),
        (1, 4),
        (1, 3),
        (1, 2),
    ]


def test_splits_piece_when_no_sequence_has_enough_capacity():
    placements = pack_balanced([7, 7, 6], capacity=10, cost=cost)
    assert [tuple(part) for part in placements] == [
        (0, 0, 0, 0, 7),
        (0, 7, 2, 0, 3),
        (1, 0, 1, 0, 7),
        (1, 7, 2, 3, 3),
    ]


@given(st.lists(st.integers(1, 16), max_size=60))
def test_balancing_preserves_tokens_and_minimizes_sequence_count(lengths):
    placements = pack_balanced(lengths, 16, cost)
    by_piece = group_pieces(placements, "piece", "start")
    assert [
        sum_contiguous_lengths(by_piece[piece], "start")
        for piece in range(len(lengths))
    ] == lengths
    sequence_lengths = [
        sum_contiguous_lengths(parts, "offset")
        for parts in group_pieces(placements, "sequence", "offset").values()
    ]
    assert len(sequence_lengths) == -(-sum(lengths) // 16) and all(
        n <= 16 for n in sequence_lengths
    )


def test_sequence_costs_are_balanced():
    lengths = random.Random(1).choices(
        [2, 3, 5, 8, 40], weights=[9, 9, 9, 5, 2], k=3000
    )
    sequence_costs = Counter()
    for part in pack_balanced(lengths, 200, cost):
        sequence_costs[part.sequence] += cost(part.length)
    assert max(sequence_costs.values()) < 1.2 * sum(sequence_costs.values()) / len(
        sequence_costs
    )


def test_sample_documents_are_fully_packed_with_little_padding(
    spark, sample_dir, encode
):
    pieces = packed_sequences(spark, sample_dir).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in load_sample_rows(sample_dir):
        ids = [*encode(text), 2]
        assert sum_contiguous_lengths(by_document[doc_id], "start") == len(ids)
        for piece in by_document[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(
                token_ids_to_bytes(ids[piece.start :][: piece.length])
            )
            assert piece.doc_tokens == len(ids)
    sequence_lengths = [
        sum_contiguous_lengths(parts, "offset")
        for parts in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.97 * 4096 * len(
        sequence_lengths
    )


def test_packing_edge_case_and_duplicate_rows_is_independent_of_partitioning(
    spark, encode
):
    rows = [*EDGE_CASE_ROWS, *[(7, prose("flood", 60))] * 300]

    def pack(partitions):
        return pack_documents(
            corpus(spark, rows, partitions),
            load_word_vocabulary(2),
            512,
            pool_bytes=20_000,
        ).collect()

    pieces = pack(3)
    assert sort_rows(pieces) == sort_rows(pack(1))
    packed_tokens = Counter(
        (piece.doc_id, piece.start + pos, piece.ids[4 * pos : 4 * pos + 4])
        for piece in pieces
        for pos in range(piece.length)
    )
    assert packed_tokens == Counter(
        (doc_id, pos, token_ids_to_bytes([token]))
        for doc_id, text in rows
        for pos, token in enumerate([*encode(text), 2])
    )
    assert all(
        sum_contiguous_lengths(parts, "offset") <= 512
        for parts in group_pieces(pieces, "sequence_id", "offset").values()
    )


def test_assembled_sequences_are_padded(spark, encode):
    pieces_df = pack_documents(
        corpus(spark, [(1, "a b c"), (2, None)]), load_word_vocabulary(2), capacity=8
    )
    (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=300).collect()
    assert (sequence.ids, sequence.lengths) == (
        token_ids_to_bytes([*encode("a b c"), 2, 2, 300, 300, 300]),
        [4, 1],
    )


def test_empty_table_has_no_pieces_and_zero_capacity_raises(spark):
    assert pack_documents(corpus(spark, []), load_word_vocabulary(2)).collect() == []
    with pytest.raises(ValueError):
        pack_documents(corpus(spark, []), load_word_vocabulary(2), capacity=0)
