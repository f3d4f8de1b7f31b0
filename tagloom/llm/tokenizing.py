"""Batch tokenization using a `tokenizers` vocabulary file."""

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagloom.llm.batches import (
    TextBatch,
    binary_array,
    expand_ranges,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-encoder cache limit, at roughly 40 bytes per word. The cache is cleared once it exceeds this size.
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 2_000


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level vocabulary in `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class CachedWordEncoder:
    """Encoder that caches token ids per distinct word and produces the same ids as the underlying tokenizer.

    Byte-level tokens never cross a word boundary, so texts can safely be split into words. Other tokenizers receive
    whole texts.
    """

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        self._vocabulary = vocabulary
        self._cuts_words = _cuts_words(config)
        added_tokens = [
            np.frombuffer(token["content"].encode(), np.uint8)
            for token in config["added_tokens"]
        ]
        self._inseparable = {
            (data[i - 1], data[i])
            for data in added_tokens
            for i in np.flatnonzero(_word_boundaries(data))
        }
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        is_boundary = (
            _word_boundaries(texts.data)
            if self._cuts_words
            else np.zeros(len(texts.data) + 1, bool)
        )
        for left_byte, right_byte in self._inseparable:
            is_boundary[1:-1] &= (texts.data[:-1] != left_byte) | (
                texts.data[1:] != right_byte
            )
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.bounds)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 32 * _MAX_CACHED_WORDS
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for batch in batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL):
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            ]
            lengths.extend(map(len, batch_ids))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate(
            [self._bounds[:-1], self._bounds[-1] + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate(ids)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)


def _cuts_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte-level pre-tokenizer boundaries where splitting does not change how either side tokenizes.

    A boundary falls between a visible character and a space or line feed, between a letter and ASCII punctuation, or
    between a single line feed and a visible character. Detection is byte-based and covers only ASCII and accented
    Latin letters.
    """
    is_accented = np.zeros(len(data), bool)
    is_accented[1:] = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter = is_accented | ((data | 0x20) - np.uint8(ord("a")) < 26)
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_visible = is_visible_ascii | is_accented
    is_line_feed = data == 0x0A
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (
        is_visible[:-1] & ((data == 0x20) | is_line_feed)[1:]
        | is_letter[:-1] & (is_visible_ascii & ~is_letter)[1:]
    )
    mask[2:-1] |= (
        is_visible[:-2] & is_line_feed[1:-1] & (is_visible_ascii | (data == 0xC3))[2:]
    )
    return mask
