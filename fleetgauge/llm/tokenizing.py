"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from fleetgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from fleetgauge.llm.texts import MemoizedStringFunction, is_space

# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PIECES_PER_CALL = 1024


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the end of a word, so texts are split there and each
    distinct piece is tokenized once. Other tokenizers encode each text whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._by_piece = _is_plain_byte_level(self._tokenizer)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets."""
        if not self._by_piece:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return from_list_array(pa.array(ids, pa.list_(pa.uint32())))
        data, offsets = from_binary_array(texts)
        split_points = _find_safe_split_points(data, offsets)
        cached_ids, indices = self._memo(
            to_binary_array(data, split_points, pa.string())
        )
        ids, id_offsets = from_list_array(cached_ids)
        lengths = np.diff(id_offsets)[indices]
        return (
            ids[concat_ranges(id_offsets[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_points, offsets)],
        )

    @functools.cached_property
    def _memo(self) -> MemoizedStringFunction:
        return MemoizedStringFunction(self._encode_pieces)

    @functools.cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(self.vocabulary_size, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return byte_lengths

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        encode = functools.partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        encoded = (
            encode([batch])[0].ids
            for batch in itertools.batched(strings, _PIECES_PER_CALL)
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), from_binary_array(pieces)[1]
            ),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[\w<>|/]+", token.content, re.ASCII)
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a text ends, whitespace begins, or a period or comma follows an ASCII letter."""
    is_split = np.zeros(len(data) + 1, bool)
    is_whitespace = is_space(data)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_split[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    is_split[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
