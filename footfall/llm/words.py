"""Tokenize batches of texts and compute 64-bit hashes of their words and word n-grams."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged, lengths_to_offsets

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"

# Fibonacci hashing constant (2**64 / golden ratio): an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, deterministically across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def split_words(
    texts: pa.Array, drop_punctuation: bool = False
) -> tuple[pa.Array, Ragged]:
    """Return the batch's lowercased words, and each text as indices into that array.

    Splits on whitespace, or on all non-alphanumeric characters if ``drop_punctuation`` is set.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    offsets = np.arange(len(encoded.dictionary) + 1)
    if drop_punctuation:
        parts = pc.split_pattern_regex(words, _NON_WORD_PATTERN)
        words = parts.flatten()
        offsets = parts.offsets.to_numpy()
    word_ids = Ragged(np.arange(len(words)), offsets).keep(
        pc.binary_length(words).to_numpy() > 0
    )
    return words, word_ids.take(encoded.indices).join_rows(tokens.offsets.to_numpy())


def word_hashes(texts: pa.Array, drop_punctuation: bool = False) -> Ragged:
    """Return each text's word hashes in order, tokenized by :func:`split_words`."""
    words, word_ids = split_words(texts, drop_punctuation)
    return word_ids.with_values(hash_strings(words)[word_ids.values])


def window_hashes(words: Ragged, n: int) -> tuple[Ragged, np.ndarray]:
    """Return the hash of each ``n``-word sliding window, and a mask of those within one text."""
    n_words = len(words.values)
    padded = np.concatenate([words.values, np.zeros(n, np.uint64)])
    hashes = np.zeros(n_words, np.uint64)
    for shift in range(n):
        hashes += padded[shift : shift + n_words]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    in_bounds = np.arange(n, n_words + n) <= np.repeat(words.offsets[1:], words.lengths)
    return words.with_values(hashes), in_bounds


def ngram_sets(words: Ragged, n: int) -> Ragged:
    """Return each text's sorted, distinct n-gram hashes, padding short or empty texts to ``n``."""
    n_padding = np.maximum(n - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], n_padding), 0)
    hashes, in_bounds = window_hashes(
        Ragged(padded, lengths_to_offsets(words.lengths + n_padding)), n
    )
    return hashes.keep(in_bounds).distinct()[0]
