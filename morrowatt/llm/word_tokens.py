"""Tokenize text with a `tokenizers` file, caching ids per word when that gives identical output."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from morrowatt.llm.batches import (
    build_list_array,
    flatten_list_array,
    lengths_to_offsets,
    split_words,
)

REMEMBERED_BYTES = 64 << 20
_WORD_BATCH_SIZE = 20_000
_SPACING_PROBE = " It's  a\ttest,\n\n12 3 ! ? \u0301e\x0b\x0c\r'll ΟΔΟΣ x "
# Printable Latin characters, for which character classes behave the same in all regex engines.
_LATIN_WORD_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]+$"
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}


class TextEncoder:
    """Batch encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._split_pattern = _split_pattern(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        if not self._drops_white_space:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return flatten_list_array(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        words, word_offsets = split_words(texts)
        ids, id_offsets = flatten_list_array(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[word_offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _drops_white_space(self) -> bool:
        full_text_ids = self._tokenizer.encode(
            _SPACING_PROBE, add_special_tokens=False
        ).ids
        return (
            full_text_ids
            == self._encode_words(_SPACING_PROBE.split()).flatten().to_pylist()
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, tokenizing only those not in this worker's cache."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._are_plain(words.take(misses))
        new_indices = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
        encoders = (
            (self._encode_plain_words, misses[is_plain]),
            (self._encode_words, misses[~is_plain]),
        )
        encoded_batches = [
            encode(words.take(indices[start : start + _WORD_BATCH_SIZE]).to_pylist())
            for encode, indices in encoders
            for start in range(0, len(indices), _WORD_BATCH_SIZE)
        ]
        self._words = pa.chunked_array([*self._words.chunks, words.take(new_indices)])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _LATIN_WORD_PATTERN),
            bool(self._split_pattern),
        )
        for token in self._added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return build_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    def _encode_plain_words(self, words: list[str]) -> pa.ListArray:
        """Fast path for `_encode_words` that skips offset tracking, the library's main cost."""
        normalized = self._tokenizer.normalizer.normalize_str(" ".join(words)) + " "
        pretokens = pa.array(
            regex.findall(f"{self._split_pattern}| ", normalized)
        ).dictionary_encode()
        tokenize = self._tokenizer.model.tokenize
        byte_encoded = (
            pretoken.strip(b" ").decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            for pretoken in pretokens.dictionary.cast(pa.binary()).to_pylist()
        )
        pretoken_ids = pa.array(
            [[t.id for t in tokenize(pretoken)] for pretoken in byte_encoded],
            self._ids.type,
        )
        ids, offsets = flatten_list_array(pretoken_ids.take(pretokens.indices))
        space_indices = np.flatnonzero(
            pretokens.indices.to_numpy() == pretokens.dictionary.index(" ").as_py()
        )
        return build_list_array(ids, np.append(0, offsets[space_indices]))

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _split_pattern(config: dict) -> str | None:
    """Return the split regex of a normalize/regex-split/byte-level tokenizer, or None if unsupported."""
    if any(token["normalized"] for token in config["added_tokens"]):
        return None
    match config["normalizer"] and config["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not regex.compile(pattern).groups:
            return pattern
    return None
