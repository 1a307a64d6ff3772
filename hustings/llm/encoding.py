"""Encoding batches of text with a ``tokenizers`` vocabulary, inside a task."""

from __future__ import annotations

import codecs
import json
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker remembers short pieces and their ids until they take up this much memory.
CACHE_BYTES = 48 << 20
_MAX_CACHED_PIECE_BYTES = 32

# The bytes that cannot be the start of a white-space character in UTF-8.
_IS_VISIBLE_START_BYTE = np.ones(256, bool)
_IS_VISIBLE_START_BYTE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
_ASCII_LETTER = np.array([chr(byte).isalpha() and byte < 0x80 for byte in range(256)])
_WORD_TERMINATORS = ".,\n"
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# How byte-level vocabularies spell bytes: visible ones as in Latin-1, the others from U+0100 on.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class Encoder:
    """Gives the ids that the tokenizer gives each whole text, followed by ``end_id``.

    A byte-level BPE tokenizer never merges across the start or end of a word. With such a one,
    texts are cut there and each distinct piece is encoded only once, which is several times faster.
    """

    def __init__(self, definition: str, end_id: int, special_tokens_as_text: bool):
        self._definition = definition
        self._end_id = end_id
        self._special_tokens_as_text = special_tokens_as_text
        self._by_pieces = _splits_on_word_boundaries(json.loads(definition))
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids per text. ``texts`` is binary and without nulls."""
        _, offsets, data = texts.cast(pa.binary()).buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
        content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]

        is_cut = (
            _find_word_boundaries(content)
            if self._by_pieces
            else np.zeros(len(content) + 1, bool)
        )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(cuts) - 1, buffers
        ).dictionary_encode()

        _, id_offsets, id_data = (
            self._ids(pieces.dictionary).take(pieces.indices).buffers()
        )
        ends = np.frombuffer(id_offsets, np.int32)[np.searchsorted(cuts, bounds)] // 4
        ids = np.insert(
            np.frombuffer(id_data, np.int32, ends[-1]), ends[1:], self._end_id
        )
        return pa.ListArray.from_arrays(
            ends + np.arange(len(ends), dtype=np.int32), ids
        )

    def _ids(self, distinct: pa.Array) -> pa.Array:
        """Each piece's ids, as the bytes of 32-bit integers."""
        seen_at = pc.index_in(self._known_pieces, value_set=distinct)
        seen = seen_at.drop_null().to_numpy()
        unseen = np.delete(np.arange(len(distinct)), seen)
        pieces = distinct.take(unseen)
        new_ids = self._encode_pieces(pieces)
        ids = pa.concat_arrays([self._known_ids.filter(seen_at.is_valid()), new_ids])

        if self._known_pieces.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            is_short = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces, pieces.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)]
            )
        order = np.empty(len(distinct), np.int64)
        order[np.append(seen, unseen)] = np.arange(len(distinct))
        return ids.take(order)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(pieces.view(pa.string()), _PLAIN_WORD)
        is_word = is_word.to_numpy(zero_copy_only=False) & self._by_pieces
        merge = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        ids, ends = array("i"), array("i", [0])
        for piece, plain in zip(
            pieces.to_numpy(zero_copy_only=False), is_word.tolist()
        ):
            if plain:
                # There is nothing to split in one word, so it can go straight to the merges.
                for token in merge(
                    codecs.charmap_decode(piece, None, _BYTE_ALPHABET)[0]
                ):
                    ids.append(token.id)
            else:
                [encoding] = encode(
                    [piece.decode(errors="replace")], add_special_tokens=False
                )
                ids.extend(encoding.ids)
            ends.append(4 * len(ids))
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(pieces), buffers)


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Marks where a word begins, with its space, and where one ends in a stop, comma or line."""
    is_cut = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_cut[spaces] = _IS_VISIBLE_START_BYTE[content[spaces + 1]]
    marks = np.flatnonzero(
        np.logical_or.reduce([content[1:] == ord(c) for c in _WORD_TERMINATORS])
    )
    is_cut[marks + 1] = _ASCII_LETTER[content[marks]]
    breaks = np.flatnonzero(content[1:-1] == ord("\n")) + 1
    is_lone = (content[breaks - 1].view(np.int8) > 0x20) & _IS_VISIBLE_START_BYTE[
        content[breaks + 1]
    ]
    is_cut[breaks[is_lone] + 1] = True
    return is_cut


def _splits_on_word_boundaries(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or set(token["content"]) & set(f" {_WORD_TERMINATORS}")
            for token in definition.get("added_tokens", [])
        )
    )
