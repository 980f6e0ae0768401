import struct
import zlib
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from morrowatt.llm import word_tokens
from morrowatt.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_pieces,
    pack_by_sum_of_squares,
)
from morrowatt.llm.queries import (
    WORD_TOKENIZER,
    packed_pieces,
    read_table,
    get_tokenizer_path,
)
from morrowatt.llm.word_tokens import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(WORD_TOKENIZER))


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            yield doc_id, start // capacity, start, len(piece), checksum


def sequence_lengths(packed_df):
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def assert_encodes_like(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x24F)), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert_encodes_like(library, encoder, texts)


def test_encoding_is_correct_after_word_cache_overflow(library, encoder, monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_encodes_like(library, encoder, [make_prose(200, seed)])


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    assert_encodes_like(
        Tokenizer.from_file(path), TextEncoder(path), EDGE_CASE_TEXTS[1:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_every_placement_minimizes_sum_of_squares(lengths):
    def sum_squared_gap_counts(gaps):
        return sum(n * n for gap, n in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), 12)
    ):
        candidates = {s: gap - length for s, gap in gaps.items() if gap >= length}
        candidates = candidates or {len(gaps): 12 - length}
        costs = {
            s: sum_squared_gap_counts(gaps | {s: remaining})
            for s, remaining in candidates.items()
        }
        assert costs[sequence_id] == min(costs.values())
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = candidates[sequence_id]


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, library):
    packed_df = packed_pieces(spark, sample_dir)
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == list(
        expected_pieces(library, rows, 2048)
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * ceil(sum(lengths) / 2048)


def test_packs_edge_case_and_duplicate_rows_across_groups(spark, library):
    documents_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, make_prose(3000, 1)]
    )
    documents_df = documents_df.union(documents_df.filter("doc_id < 6"))
    pieces_df = chunk_documents(
        with_conflicting_columns(documents_df, "piece"),
        get_tokenizer_path(WORD_TOKENIZER),
        16,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset"), 16, pieces_per_group=100
    )
    assert collect_sorted_tuples(packed_df, *PIECE_COLUMNS) == sorted(
        expected_pieces(library, collect_sorted_tuples(documents_df), 16)
    )
    assert max(sequence_lengths(packed_df)) == 16
    sequences = dict(assemble_sequences(packed_df).collect())
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids
    with pytest.raises(ValueError, match="exceeds the capacity"):
        pack_pieces(pieces_df, 8)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
