"""Sets of word shingles and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    count_true_per_row,
    window_hashes,
)
from millrace.llm.texts import lower_ascii, split_words, utf8

SIGNATURE_DTYPE = np.dtype(np.uint16)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct, ASCII-lowercased shingles as sorted 64-bit hashes, and the set offsets.

    A text with fewer than ``shingle_size`` words produces one shingle; a text with no words produces none.
    """
    data, text_offsets = utf8(texts)
    words = split_words(lower_ascii(data), text_offsets)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingles = window_hashes(padded, shingle_size)[
        concat_ranges(lengths_to_offsets(n_words + shingle_size)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(
        count_true_per_row(distinct_mask, offsets)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Return one MinHash signature per set, keeping 16 bits per permutation. Empty sets get all zeros."""
    non_empty = np.diff(offsets) > 0
    signatures = np.zeros((len(non_empty), n_permutations), SIGNATURE_DTYPE)
    starts = offsets[:-1][non_empty]
    if len(starts):
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        signatures[non_empty] = np.column_stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        )
    return signatures
