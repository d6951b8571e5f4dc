"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

import codecs
import json
import os
import sys
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from tokenizers import Tokenizer

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An encoder clears its cache once the cache exceeds this size.
MEMO_BYTES = 48 * 2**20

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer does not split.
_ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def _is_letter(text_bytes: np.ndarray) -> np.ndarray:
    lowered = text_bytes | 0x20
    return (lowered >= ord("a")) & (lowered <= ord("z"))


def _may_be_space(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that could start a UTF-8 whitespace character."""
    return (
        (text_bytes <= 0x20)
        | (text_bytes == 0xC2)
        | ((text_bytes >= 0xE1) & (text_bytes <= 0xE3))
    )


def _byte_level_alphabet() -> str:
    """Return the byte-to-character table of a byte-level vocabulary. Space and non-printables map above Latin-1."""
    unused_code_points = count(256)
    return "".join(
        chr(
            byte
            if byte != 0x20 and chr(byte).isprintable()
            else next(unused_code_points)
        )
        for byte in range(256)
    )


def _uses_gpt2_pre_tokenizer(definition: dict) -> bool:
    """Return whether a tokenizer uses the GPT-2 byte-level pre-tokenizer with no prefix space or normalizer."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_gpt2_style = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_gpt2_style and definition.get("normalizer") is None


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` on untruncated texts.

    A byte-level tokenizer never merges across the end of a run of letters, the position before a word's leading space,
    or either side of the line break before a word. Texts are split at these boundaries and each piece's ids are cached.
    Splitting is skipped for texts that contain an added token, and for all other tokenizer types.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _uses_gpt2_pre_tokenizer(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [
            "".join(rf"\x{{{ord(char):x}}}" for char in token.content)
            for token in added_tokens
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
        piece_offsets = self._cuts(
            texts, np.frombuffer(data_buffer, np.uint8, text_offsets[-1]), text_offsets
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), data_buffer
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(piece_offsets, text_offsets[1:-1])
        ]
        return np.split(ids.values.to_numpy(), token_offsets)

    def _stay_whole(self, texts: pa.Array) -> np.ndarray:
        unsplittable = np.full(len(texts), not self._may_cut)
        # Arrow's regex search is several times faster than the equivalent literal substring search.
        for pattern in self._added:
            unsplittable |= pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
        return unsplittable

    def _cuts(
        self, texts: pa.Array, text_bytes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the final end offset."""
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        current_bytes = text_bytes[:-1]
        next_bytes = text_bytes[1:]
        is_letter = _is_letter(text_bytes)
        precedes_word = ~_may_be_space(next_bytes)
        newline_before_word = (current_bytes == ord("\n")) & precedes_word
        is_boundary[1:-1] = (
            is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
        ) | newline_before_word
        is_boundary[:-2] |= (
            (current_bytes == ord(" ")) & precedes_word
        ) | newline_before_word
        # A text's trailing space is never a word's leading space, regardless of how the next text starts.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[:-1] &= np.repeat(~self._stay_whole(texts), np.diff(text_offsets))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of ``pieces``, which must be distinct, tokenizing any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(pieces.take(cache_misses))
        return self._ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> None:
        """Tokenize and cache each piece. Single words skip pre-tokenization and go directly to the model."""
        word_mask = pc.match_substring_regex(pieces, _ONE_WORD).to_numpy(
            zero_copy_only=False
        )
        word_mask = word_mask & ~self._stay_whole(pieces)
        piece_bytes = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_level_alphabet()
        ids, offsets = [], [0]
        for piece, is_word in zip(piece_bytes, word_mask.tolist()):
            if is_word:
                for token in tokenize(
                    codecs.charmap_decode(piece, "strict", alphabet)[0]
                ):
                    ids.append(token.id)
            else:
                ids += self._tokenizer.encode(
                    piece.decode(), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        new_ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), pa.concat_arrays([self._ids, new_ids])

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )
