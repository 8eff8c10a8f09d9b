"""Text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    combine,
    offsets_to_row_indices,
    count_true_per_row,
    find_run_offsets,
    window_hashes,
    window_starts,
)
from millrace.llm.texts import (
    Words,
    is_continuation_byte,
    is_whitespace,
    split_words,
    utf8,
    within,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five that the text holds twice or more, the first included",
    "n_capitals": "letters from A to Z",
    "n_marks": "ASCII characters in words that are neither letters nor digits",
    "n_marked_words": "words that end in such a mark",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before them",
}

REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every statistic in :data:`STATISTICS` over each full text."""
    data, offsets = utf8(texts)
    words = split_words(data, offsets)
    is_space = is_whitespace(data)
    is_upper = within(data, "A", "Z")
    is_punctuation = ~(
        is_space
        | is_upper
        | within(data, "a", "z")
        | within(data, "0", "9")
        | (data >= 0x80)
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(offsets)
        - count_true_per_row(is_space | is_continuation_byte(data), offsets),
        "n_symbols": count_true_per_row(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        "n_dup_lines": _count_duplicate_lines(
            split_words(data, offsets, data == ord("\n")), words
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_capitals": count_true_per_row(is_upper, offsets),
        "n_marks": count_true_per_row(is_punctuation, offsets),
        "n_marked_words": count_true_per_row(
            is_punctuation[words.ends - 1], words.bounds
        ),
        "n_top_word": _max_word_frequency(words),
        "n_stutters": count_true_per_row(
            np.diff(_encode_text_word_keys(words), prepend=-1) == 0, words.bounds
        ),
    }


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys = np.sort(_encode_text_word_keys(lines)[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(words.bounds) - 1
    )


def _max_word_frequency(words: Words) -> np.ndarray:
    keys = np.sort(_encode_text_word_keys(words))
    max_counts = np.zeros(len(words.bounds) - 1, np.int64)
    run_offsets = find_run_offsets(keys)
    np.maximum.at(max_counts, keys[run_offsets[:-1]] >> 32, np.diff(run_offsets))
    return max_counts


def _encode_text_word_keys(words: Words) -> np.ndarray:
    return offsets_to_row_indices(words.bounds) << 32 | words.codes


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    starts, row_indices = window_starts(words.bounds, REPEAT_WINDOW)
    keys = combine(
        window_hashes(words.codes, REPEAT_WINDOW)[starts], row_indices.astype(np.uint64)
    )
    _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    in_repeated_ngram[
        starts[counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return count_true_per_row(in_repeated_ngram, words.bounds)
