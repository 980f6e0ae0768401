from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from morrowatt.llm import merge_rounds
from morrowatt.llm.queries import (
    PIECE_TOKENIZER,
    piece_round_trip,
    read_table,
    get_tokenizer_path,
)
from morrowatt.llm.sentence_pieces import decode_ids, encode_texts, load_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return load_model(get_tokenizer_path(PIECE_TOKENIZER))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.text(" ▁Áathe-=\n", max_size=80), min_size=1, max_size=5)
)
def test_encoding_matches_sentencepiece(library, model, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999)), min_size=1, max_size=4
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, model, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_control_token_terminates_byte_sequence(library, model):
    ids = [library.piece_to_id(piece) for piece in ("<0xC3>", "<s>", "<0xA9>")]
    assert model.decode(pa.array([ids]))[0].as_py() == library.decode(ids)


@pytest.mark.parametrize("unit", [" ", "a", "the", "=-", "漢", "ab c"])
@pytest.mark.parametrize("repeats", [170, 511, 512, 40_000])
def test_encoding_long_repetitive_text_matches_sentencepiece(
    library, model, unit, repeats
):
    text = unit * repeats + "x"
    assert model.encode(pa.array([text]))[0].as_py() == library.encode(text)


@pytest.mark.parametrize("symbols", [1, 7, 600])
def test_encoding_is_independent_of_merge_batch_size(
    library, model, monkeypatch, symbols
):
    monkeypatch.setattr(merge_rounds, "SYMBOLS_AT_ONCE", symbols)
    texts = [*filter(None, EDGE_CASE_TEXTS), "the" * 300, make_prose(200, 2)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("size", [1, 2, 50_000])
def test_key_index_finds_exactly_the_indexed_keys(size):
    keys = np.random.default_rng(size).choice(1 << 50, size + 1_000, replace=False)
    positions, found_mask = merge_rounds.KeyIndex(keys[:size]).find(keys)
    assert (
        np.flatnonzero(found_mask).tolist()
        == positions[found_mask].tolist()
        == list(range(size))
    )


def test_decode_maps_null_to_empty_string_and_rejects_out_of_vocabulary_ids(model):
    assert model.decode(pa.array([None], pa.list_(pa.int32()))).to_pylist() == [""]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        model.decode(pa.array([[32000]]))


def test_edge_case_round_trip_matches_sentencepiece(spark, library, model):
    documents_df = make_documents(spark, [*EDGE_CASE_TEXTS, make_prose(400_000, 1)])
    documents_df = documents_df.union(documents_df.filter("doc_id = 4"))
    decoded_df = decode_ids(
        encode_texts(with_conflicting_columns(documents_df, "ids"), model), model
    )
    encoded_rows = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in collect_sorted_tuples(documents_df)
    ]
    expected = [
        (doc_id, ids, library.decode(ids) or "", "foreign")
        for doc_id, ids in encoded_rows
    ]
    assert (
        collect_sorted_tuples(decoded_df, "doc_id", "ids", "text", "salt") == expected
    )
    assert decode_ids(encode_texts(make_documents(spark, []), model), model).isEmpty()


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text or "")
        digest_inputs = (",".join(map(str, ids)), library.decode(ids) or "")
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in digest_inputs))
        )
    assert collect_sorted_tuples(piece_round_trip(spark, sample_dir)) == expected
