"""Whole-text statistics that distinguish prose from low-quality text without using word lists."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged, utf8_bytes
from footfall.llm.words import hash_strings, split_words, window_hashes

# Byte classes whose relative frequency is computed for each text.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "pause_mark": b",.:;",
    "emphasis_mark": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    "n_bytes",
    "byte_entropy",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_2gram_share",
    "repeated_5gram_share",
    "mean_line_length",
    "sentence_line_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.LargeStringArray) -> np.ndarray:
    """Compute a row of finite ``STATISTICS`` per text. Ratios with a zero denominator are 0."""
    stats = _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    return np.column_stack([stats[name] for name in STATISTICS]).astype(float)


def _byte_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    counts = np.array([np.bincount(text, minlength=256) for text in utf8_bytes(texts)])
    n_bytes = counts.sum(axis=1)
    shares = _safe_ratio(counts, n_bytes[:, None])
    entropy = -(shares * np.log2(np.where(counts, shares, 1))).sum(axis=1)
    class_shares = {
        f"{name}_share": shares[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }
    return {"n_bytes": n_bytes, "byte_entropy": entropy, **class_shares}


def _word_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    vocabulary, words = split_words(texts)
    hashes = words.with_values(hash_strings(vocabulary)[words.values])
    lengths = words.with_values(pc.utf8_length(vocabulary).to_numpy()[words.values])
    distinct_hashes, counts = hashes.distinct()
    n_words = words.lengths
    stats = {
        "n_words": n_words,
        "mean_word_length": _safe_ratio(lengths.reduce(np.add), n_words),
        "longest_word": lengths.reduce(np.maximum),
        # Short words are a language-independent proxy for function words.
        "short_word_share": _safe_ratio(
            lengths.keep(lengths.values <= 3).lengths, n_words
        ),
        "distinct_word_share": _safe_ratio(distinct_hashes.lengths, n_words),
        "top_word_share": _safe_ratio(
            distinct_hashes.with_values(counts).reduce(np.maximum), n_words
        ),
    }
    for n in (2, 5):
        ngrams, is_complete = window_hashes(hashes, n)
        stats[f"repeated_{n}gram_share"] = _duplicate_ratio(ngrams.keep(is_complete))
    return stats


def _line_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_per_text.flatten())
    lengths = Ragged(
        pc.binary_length(lines).to_numpy(), lines_per_text.offsets.to_numpy()
    )
    non_empty_hashes = lengths.with_values(hash_strings(lines)).keep(lengths.values > 0)
    stripped_lengths = pc.binary_length(pc.utf8_rtrim(lines, ".!?\"'。")).to_numpy()
    n_sentence_lines = lengths.keep(stripped_lengths < lengths.values).lengths
    return {
        "mean_line_length": _safe_ratio(
            lengths.reduce(np.add), non_empty_hashes.lengths
        ),
        "sentence_line_share": _safe_ratio(n_sentence_lines, non_empty_hashes.lengths),
        "repeated_line_share": _duplicate_ratio(non_empty_hashes),
    }


def _duplicate_ratio(rows: Ragged) -> np.ndarray:
    return _safe_ratio(rows.lengths - rows.distinct()[0].lengths, rows.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
