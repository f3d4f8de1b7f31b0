"""Compute word n-grams (shingles) as 64-bit hashes."""

from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from tagloom.llm.batches import (
    TextBatch,
    binary_array,
    expand_ranges,
    lengths_to_offsets,
    splitmix64,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: TextBatch, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles concatenated into one array, and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than `ngram_size` words has one shingle, or none if it has no words.
    """
    word_hashes, word_counts = _hashed_words(texts)
    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    starts = lengths_to_offsets(word_counts + ngram_size - 1)
    padded = np.zeros(starts[-1] + ngram_size, np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = padded[:-ngram_size].copy()
    for shift in range(1, ngram_size):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[shift : shift - ngram_size]

    shingle_counts = np.maximum(
        word_counts - ngram_size + 1, np.minimum(word_counts, 1)
    )
    shingles = splitmix64(rolling_hashes[expand_ranges(starts[:-1], shingle_counts)])
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    distinct_indices = np.flatnonzero(is_new)
    return shingles[distinct_indices[:-1]], np.diff(
        np.searchsorted(distinct_indices, bounds)
    )


def _hashed_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = binary_array(
        data[in_word], lengths_to_offsets(inclusive_ends - starts + 1)
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()], np.diff(
        np.searchsorted(starts, texts.bounds)
    )
