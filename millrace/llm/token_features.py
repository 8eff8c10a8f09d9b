"""Tokenization and token features for the span tagger."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import combine
from millrace.llm.texts import (
    Words,
    hash_values_64,
    is_continuation_byte,
    lower_ascii,
    split_words,
    utf8,
    within,
)

PREFIX_BYTES = (4, 5, 6, 7, 8, 9)


@dataclass(frozen=True)
class Tokens:
    """Case-insensitive alphanumeric tokens from a batch of texts."""

    words: Words
    forms: (
        np.ndarray
    )  # per vocabulary word: prefix hashes, shortest first, then the full-word hash
    text_bounds: np.ndarray  # text offsets, in bytes
    continuations: np.ndarray  # positions of UTF-8 continuation bytes

    def offsets(self, text_indices: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert offsets in the concatenated bytes to code point offsets within the given texts."""
        starts = self.text_bounds[text_indices]
        n_continuations = np.searchsorted(
            self.continuations, byte_offsets
        ) - np.searchsorted(self.continuations, starts)
        return byte_offsets - starts - n_continuations


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Tokenize whole texts. Prefix features generalize to unseen words that share a stem with known ones."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    words = split_words(
        data,
        offsets,
        ~(
            within(data, "a", "z")
            | within(data, "0", "9")
            | _is_non_ascii_letter_byte(data)
        ),
    )
    vocabulary = pc.utf8_lower(words.vocabulary.view(pa.string())).view(pa.binary())
    vocab_bytes, vocab_offsets = utf8(vocabulary)
    starts = vocab_offsets[:-1]
    lengths = np.diff(vocab_offsets)
    forms = []
    prefix_hash = np.ones(len(vocabulary), np.uint64)
    for position in range(max(PREFIX_BYTES)):
        prefix_hash = combine(
            prefix_hash,
            vocab_bytes.take(starts + position, mode="clip") * (position < lengths),
        )
        if position + 1 in PREFIX_BYTES:
            forms.append(prefix_hash)
    return Tokens(
        words,
        np.column_stack((*forms, hash_values_64(vocabulary))),
        offsets,
        np.flatnonzero(is_continuation_byte(data)),
    )


def _is_non_ascii_letter_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of non-ASCII bytes, excluding Latin-1 symbols and the punctuation and spaces in U+2000-U+203F."""
    is_letter = data >= 0x80
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_letter[
        np.concatenate(
            (symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2)
        )
    ] = False
    return is_letter
