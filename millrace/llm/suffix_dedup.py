"""Remove long duplicated byte substrings using difference-cover (DC3) suffix sorting.

Spark partitions the corpus's suffixes into size-bounded shards, co-locating those that share their first
``min_bytes`` bytes (see :mod:`millrace.llm.segments`). Each shard sorts its suffixes with the difference
cover {1, 2} modulo 3: sort the triples at the sampled positions, recurse on their ranks, and merge in the
remaining suffixes. Duplicates are then adjacent and are found by comparing neighboring prefixes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millrace.llm.arrays import SPAN_ARRAY_TYPE, merge_span_lists, build_span_lists
from millrace.llm.groups import map_groups
from millrace.llm.segments import (
    SPAN_SCHEMA,
    find_segments,
    to_document_spans,
    with_spans,
)
from millrace.llm.tables import select_texts_by_id
from millrace.llm.texts import add_text_columns, remove_byte_ranges, utf8

_COMPARISON_BATCH_BYTES = 2**19


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches never
    cross document boundaries. Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the
    remaining bytes as ``kept``, which is binary because a span may split a multi-byte character.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are not
    truncated. Rows with a null ID are dropped, rows with the same ID are deduplicated, other columns are
    ignored, and empty input returns no rows.
    """

    def search_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = utf8(shard["content"])
        starts = _find_repeat_starts(data, offsets, min_bytes)
        yield to_document_spans(shard, offsets, starts, starts + min_bytes)

    def find_spans() -> DataFrame:
        segments = find_segments(
            texts, utf8, np.dtype(np.uint8), min_bytes, shard_bytes
        )
        duplicate_spans = map_groups(
            segments.contested, ["shard"], search_shard, SPAN_SCHEMA
        )
        return duplicate_spans.unionByName(segments.copies.drop("first_doc"))

    texts = select_texts_by_id(docs)
    docs_with_spans = with_spans(texts, find_spans)
    schema = f"n_bytes bigint, spans {SPAN_ARRAY_TYPE}, kept binary"
    return add_text_columns(
        docs_with_spans, "text", _remove_spans, schema, also=["spans"]
    ).drop("text")


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be non-negative integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    base = max(int(text.max()), size) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # When size % 3 == 1, an empty suffix acts as a sentinel between the mod-1 and mod-2 positions.
    sample = np.concatenate((np.arange(1, size + 1, 3), np.arange(2, size, 3)))
    triples, triple_ranks = np.unique(
        pairs[sample] * base + text[sample + 2], return_inverse=True
    )
    sample = sample[
        (
            np.argsort(triple_ranks)
            if len(triples) == len(sample)
            else build_suffix_array(triple_ranks)
        )
    ]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # After one or two symbols, both suffixes reach sampled positions and can be compared by rank.
    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * base + rank[positions + 1]

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * base + rank[positions + 2]

    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    is_mod1 = sample % 3 == 1
    n_smaller = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    n_smaller += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    is_non_sample = np.zeros(size, bool)
    merged = np.empty(size, np.int64)
    is_non_sample[n_smaller + np.arange(len(non_sample))] = True
    merged[is_non_sample], merged[~is_non_sample] = non_sample, sample
    return merged


def _find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the starts of ``length``-byte substrings that fit in one segment and equal a suffix array neighbor."""
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= length
    )
    suffix_array = build_suffix_array(data)
    suffix_array = suffix_array[in_bounds[suffix_array]]
    prefixes = sliding_window_view(data, length)
    batch_size = max(1, _COMPARISON_BATCH_BYTES // length)
    equals_previous = np.zeros(len(suffix_array) + 1, bool)
    for batch_start in range(0, len(suffix_array) - 1, batch_size):
        batch = prefixes[suffix_array[batch_start : batch_start + batch_size + 1]]
        equals_previous[batch_start + 1 : batch_start + len(batch)] = (
            batch[1:] == batch[:-1]
        ).all(axis=1)
    return suffix_array[equals_previous[:-1] | equals_previous[1:]]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    data, offsets = utf8(texts)
    row_indices, starts, ends = merge_span_lists(spans)
    remaining = remove_byte_ranges(
        data, offsets, offsets[row_indices] + starts, offsets[row_indices] + ends
    )
    return (
        np.diff(offsets),
        build_span_lists(len(texts), row_indices, starts, ends),
        remaining,
    )
