"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The sentencepiece library is used only to load and validate the model. Each task encodes the
distinct words of a batch of texts together, and no shuffle is needed.
"""

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from morrowatt.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_list_array,
    map_column,
    lengths_to_offsets,
    broadcast_model,
    flatten_text_bytes,
    sanitize_text,
)
from morrowatt.llm.merge_rounds import (
    KeyIndex,
    MergeTable,
    merge_words,
    encode_pair_keys,
)

SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " \u2047 "
# Control ids decode to nothing but terminate a byte sequence. 0xFF and 0xFE never occur in UTF-8.
_CONTROL_BYTE = 0xFF
_NORMALISER_PROBE = " A  \ufb01\te\u0301 "


@dataclass(frozen=True)
class SentencePieceModel:
    """An array-backed BPE vocabulary. Create instances with `load_model`."""

    characters: KeyIndex  # code points of single-character pieces
    character_ids: np.ndarray
    byte_ids: np.ndarray
    neighbours: KeyIndex  # code point pairs that are adjacent in at least one piece
    merges: MergeTable
    surfaces: (
        pa.Array
    )  # decoded bytes of every id, followed by their start-of-text variants
    is_control: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, offsets = flatten_text_bytes(
            pc.binary_join_element_wise(prefix, texts, "")
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        # A literal SPACE_MARK merges with the spaces that follow it, so never split after its last byte.
        is_word_start[1:] &= data != SPACE_MARK.encode()[-1]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return build_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(id_lists)
        if not np.all((ids >= 0) & (ids < len(self.is_control))):
            raise ValueError("A piece id is null or outside the vocabulary")
        non_control_indices = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids = ids.copy()
        ids[first_indices[first_indices < offsets[1:]]] += len(self.is_control)
        data, byte_offsets = flatten_text_bytes(self.surfaces.take(ids))
        codecs.register_error("replace_each_byte", _handle_decode_error)
        texts = build_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace_each_byte") for text in texts], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = flatten_text_bytes(words)
        escaped_text = data.tobytes().decode().replace(" ", SPACE_MARK)
        code_points = np.frombuffer(escaped_text.encode("utf-32-le"), np.int32)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_indices, in_vocab = self.characters.find(code_points)
        # Characters that are not adjacent in any piece can never merge, so split words between them.
        is_word_start = ~self.neighbours.find(
            encode_pair_keys(np.roll(code_points, 1), code_points)
        )[1]
        is_word_start[np.searchsorted(char_starts, byte_offsets[:-1])] = True

        ids = np.full(len(data), -1, np.int32)
        ids[char_starts] = merge_words(
            self.character_ids[char_indices], is_word_start, self.merges
        )
        needs_byte_fallback = np.repeat(
            ~in_vocab, np.diff(char_starts, append=len(data))
        )
        ids[needs_byte_fallback] = self.byte_ids[data[needs_byte_fallback]]
        return build_list_array(
            ids[ids >= 0], lengths_to_offsets(ids >= 0)[byte_offsets]
        )


def encode_texts(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Replace `text` with `ids`, matching `SentencePieceProcessor.encode` without BOS and EOS ids.

    A null or empty text yields no ids. Rows are encoded independently, so duplicates are preserved.
    Other columns pass through, except an existing `ids` column.
    """
    get_model = broadcast_model(df.sparkSession, model)
    texts = df.withColumn("text", sanitize_text())
    return map_column(
        texts, "text", lambda batch: [get_model().encode(batch)], "ids array<int>"
    )


def decode_ids(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add or replace `text` by decoding `ids`, matching `SentencePieceProcessor.decode`.

    A null or empty list yields an empty string. An out-of-vocabulary id raises an error.
    """
    get_model = broadcast_model(df.sparkSession, model)
    return map_column(
        df,
        "ids",
        lambda batch: [get_model().decode(batch)],
        "text string",
        keep_input=True,
    )


def load_model(model_file: str) -> SentencePieceModel:
    """Load a BPE model with byte fallback and no normalisation. Other models are rejected."""
    processor = SentencePieceProcessor(model_file=model_file)
    vocab_ids = range(processor.vocab_size())
    special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
    pieces = {
        processor.id_to_piece(i): i
        for i in vocab_ids
        if not any(check(i) for check in special_checks)
    }
    characters = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
    adjacent_pairs = {
        ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])
    }
    merges = sorted(
        (pieces[piece[:split]] << 32 | pieces[piece[split:]], i)
        for piece, i in pieces.items()
        for split in range(1, len(piece))
        if piece[:split] in pieces and piece[split:] in pieces
    )
    pair_keys, merged_ids = np.array(merges).T.copy()
    ranks = np.unique(
        [-processor.get_score(i) for i in vocab_ids], return_inverse=True
    )[1]
    surfaces = [
        _get_surface_bytes(processor, i, is_text_start)
        for is_text_start in (False, True)
        for i in vocab_ids
    ]
    model = SentencePieceModel(
        characters=KeyIndex(np.array(list(characters))),
        character_ids=np.array(list(characters.values()), np.int32),
        byte_ids=np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ),
        neighbours=KeyIndex(np.array(list(adjacent_pairs))),
        merges=MergeTable(
            KeyIndex(pair_keys),
            merged_ids.astype(np.int32),
            ranks[merged_ids].astype(np.int32),
        ),
        surfaces=pa.array(surfaces),
        is_control=np.array([processor.is_control(i) for i in vocab_ids]),
    )
    probe = _NORMALISER_PROBE + "".join(list(pieces)[::16])
    has_multiword_pieces = any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
    )
    if has_multiword_pieces or model.encode(pa.array([probe]))[
        0
    ].as_py() != processor.encode(probe):
        raise ValueError(
            f"{model_file} is not a word-level BPE model without normalisation"
        )
    return model


def _get_surface_bytes(
    processor: SentencePieceProcessor, piece_id: int, is_text_start: bool
) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_control(piece_id):
        return bytes([_CONTROL_BYTE])
    if processor.is_unknown(piece_id):
        return _UNKNOWN_SURFACE.encode()
    if processor.is_byte(piece_id):
        return bytes([min(int(piece[1:-1], 16), _CONTROL_BYTE - 1)])
    return (
        piece.removeprefix(SPACE_MARK if is_text_start else "")
        .replace(SPACE_MARK, " ")
        .encode()
    )


def _handle_decode_error(error: UnicodeDecodeError) -> tuple[str, int]:
    is_control = error.object[error.start] == _CONTROL_BYTE
    return "" if is_control else "\N{REPLACEMENT CHARACTER}", error.start + 1
