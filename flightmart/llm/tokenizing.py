"""Encode texts as token ids with the ``tokenizers`` library, caching each distinct word."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from flightmart.llm.arrays import (
    lengths_to_bounds,
    to_binary_array,
    to_ragged_bytes,
    concat_ranges,
    iter_text_blocks,
)

_SPACE = ord(" ")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Characters that commonly appear immediately after a word.
_WORD_TERMINATORS = b".,\n"

_MEMO_BYTES = 16 * 2**20
_PIECES_PER_STRING = 32
_BYTES_PER_CALL = 2**13


class Encoder:
    """Encoder that passes each text to the tokenizer whole. See ``create_encoder``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.largest_id: int = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a ragged array. Texts must not be null."""
        ids, lengths = [np.empty(0, np.uint32)], []
        for rows in iter_text_blocks(texts, _BYTES_PER_CALL):
            strings = (
                texts[rows].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            lengths += map(len, batch_ids)
        return np.concatenate(ids), lengths_to_bounds(lengths)


class PiecewiseEncoder(Encoder):
    """Caching encoder for byte-level tokenizers that produces the same ids several times faster.

    A byte-level tokenizer never merges across the start of a word or its trailing punctuation, so
    texts are split at those positions and the token ids of each distinct piece are cached.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > _SPACE
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            self._token_bytes[token_id], self._opens_word[content_bytes[0]] = (
                len(content_bytes),
                False,
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes > _MEMO_BYTES:
            self._forget()
        data, text_bounds = to_ragged_bytes(texts)
        piece_bounds = self._cuts(data, text_bounds)
        n_cached = len(self._pieces)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._pieces, to_binary_array(data, piece_bounds)])
        )
        self._pieces = dict_encoded.dictionary
        self._learn(self._pieces[n_cached:])

        piece_indices = dict_encoded.indices.to_numpy()[n_cached:]
        lengths = self._lengths.take(piece_indices)
        ids = self._ids.take(
            concat_ranges(lengths_to_bounds(self._lengths).take(piece_indices), lengths)
        )
        return (
            ids,
            lengths_to_bounds(lengths)[np.searchsorted(piece_bounds, text_bounds)],
        )

    def _word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a space precedes a word in the same string."""
        is_word_start = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == _SPACE)
        is_word_start[space_positions] = self._opens_word.take(
            data.take(space_positions + 1)
        )
        is_word_start[bounds - 1] = False
        return is_word_start

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        is_boundary = self._word_starts(data, text_bounds)
        word_ends = np.flatnonzero(
            np.any([data[1:] == byte for byte in _WORD_TERMINATORS], axis=0)
        )
        is_boundary[word_ends + 1] = (data[word_ends] >= ord("a")) & (
            data[word_ends] <= ord("z")
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and cache their token ids.

        Words are concatenated for encoding, then the ids are split per piece by token byte length.
        """
        data, bounds = to_ragged_bytes(pieces)
        joins_previous = self._word_starts(data, bounds)[bounds]
        joins_previous[::_PIECES_PER_STRING] = False
        ids, _ = super().encode(to_binary_array(data, bounds[~joins_previous]))
        lengths = np.diff(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )
        self._ids = np.concatenate([self._ids, ids])
        self._lengths = np.concatenate([self._lengths, lengths], dtype=np.int32)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int32)


def create_encoder(tokenizer_json: str) -> Encoder:
    """Create the fastest encoder that matches this tokenizer, without truncation or padding."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        PiecewiseEncoder(tokenizer)
        if _is_plain_byte_level(tokenizer)
        else Encoder(tokenizer)
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            {_SPACE, *_WORD_TERMINATORS} & set(token.content.encode())
            for token in added_tokens
        )
    )
