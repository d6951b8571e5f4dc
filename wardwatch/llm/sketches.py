"""Shingle sets and their parity sketches.

In a parity sketch, each shingle flips the bit indexed by its hash. Shared shingles cancel out, so the number of bits or
segments in which two sketches differ is at most the size of the sets' symmetric difference. Two forms are used:

- the full 2^64-bit sketch, split into segments. A segment's signature is the XOR of the indices of its set bits;
- the same sketch folded to a few bits per shingle, where Hamming distance costs one machine instruction per word.
"""

import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

from wardwatch.llm.batches import lengths_to_offsets

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FOLDED_BITS_PER_SHINGLE = 8
# Without extra segments, small sets would often have too few non-empty segments by chance.
_EXTRA_SEGMENTS = 32
# 2^64 divided by the golden ratio, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: texts match if their ``words``-word shingle sets have Jaccard similarity >= ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 70 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and below 70 percent no segment of a sketch is sure to agree"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size yields a single
        shingle, and a text without words yields none.
        """
        word_hashes, text_offsets = _hash_words(texts)
        shingles = _hash_ngrams(word_hashes, self.words)

        def shingles_for_text(start: int, stop: int) -> np.ndarray:
            if stop - start < self.words:
                return _hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
            sorted_shingles = np.sort(shingles[start : stop - self.words + 1])
            return sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]

        return [
            shingles_for_text(start, stop)
            for start, stop in pairwise(text_offsets.tolist())
        ]

    def bands(self, size: int) -> range:
        """Return the size bands to search for a set's matches. Band b covers sizes in (2^(b-1), 2^b].

        A pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        return (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def tolerance(self, size: int, band: int) -> int:
        """Return the maximum number of shingles by which a set can differ from a match in ``band``."""
        return min(size, 2**band) * (100 - self.percent) // self.percent

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the signatures of a set's non-empty segments in ``band``.

        Any ``tolerance`` + 1 of them include a signature of each matching set. Empty segments are skipped because they
        would make every pair a candidate. Matching sets that share only empty segments each have at most ``tolerance``
        non-empty ones, so only such sets get a sentinel signature for their empty segments.
        """
        n_segments = 3 * self.tolerance(2**band, band) // 2 + _EXTRA_SEGMENTS
        segment_ids = (shingles >> 32) * n_segments >> 32
        parities = np.bitwise_xor.reduceat(
            shingles,
            np.flatnonzero(np.append(True, segment_ids[1:] != segment_ids[:-1])),
        )
        if len(parities) <= self.tolerance(len(shingles), band):
            parities = np.append(parities, np.uint64(0))
        return parities + band

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with combined size ``total_size`` match when ``difference`` shingles differ."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)


def build_bitmap_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of 64-bit words per set, with a common width based on the mean set size."""
    n_bits = 64 * (
        1
        + _FOLDED_BITS_PER_SHINGLE
        * sum(map(len, shingle_sets))
        // (64 * len(shingle_sets))
    )
    flip_counts = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(count & 1).view(np.uint64) for count in flip_counts])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, and the start offset of each text followed by the final end offset."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    dict_encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[dict_encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine every ``length`` consecutive hashes into one order-sensitive hash."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined ^= hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> 32
    return combined
