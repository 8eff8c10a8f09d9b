"""Deduplicate passages across documents using suffix automata.

Passages that later documents may repeat are partitioned into size-bounded reference shards
(see :mod:`millrace.llm.segments`), and a suffix automaton is built for each shard. Each passage is
streamed through the only automaton that can match it to compute its matching statistics. Maximal
matches of at least ``min_words`` words are removed.

The automata are broadcast if their measured size is within a threshold. Above it they would not fit on
one machine, so passages are shuffled to the task that builds their shard's automaton. Both strategies
produce the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import SPAN_ARRAY_TYPE, merge_span_lists, build_span_lists
from millrace.llm.groups import map_groups, split_batches_by_key
from millrace.llm.segments import (
    SPAN_SCHEMA,
    find_segments,
    to_document_spans,
    propagate_spans_to_recurrences,
    with_spans,
)
from millrace.llm.suffix_automaton import SuffixAutomaton
from millrace.llm.tables import deduplicate_by_id
from millrace.llm.texts import add_text_columns, remove_byte_ranges, split_words, utf8

_WORD_DTYPE = np.dtype(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 2**17,
    broadcast_words: int = 2**19,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    The first document containing a passage keeps all its occurrences. Words are compared by 64-bit
    hash, ignoring the whitespace between them. Adds ``n_words`` and the maximal removed ``spans``, as
    word offsets, and replaces ``text`` with the remaining text, preserving its whitespace. An automaton
    uses at most 104 bytes per word, so ``broadcast_words`` limits the broadcast size.

    Null text is treated as empty, texts shorter than ``min_words`` are unchanged, and long texts are not
    truncated. Rows with a null ID are dropped, rows with the same ID are deduplicated, and empty input
    returns no rows. Other columns pass through unless their names collide with the output columns.
    """

    def find_spans() -> DataFrame:
        segments = find_segments(
            texts, _hash_words, _WORD_DTYPE, min_words, shard_words
        )
        match_fn = (
            _match_by_broadcast
            if segments.contested_symbols <= broadcast_words
            else _match_within_shards
        )
        later_duplicates = segments.copies.filter("doc_id > first_doc").drop(
            "first_doc"
        )
        spans = match_fn(segments.contested, min_words).unionByName(later_duplicates)
        return propagate_spans_to_recurrences(spans, segments.recurrences, min_words)

    texts = deduplicate_by_id(docs.drop("spans"))
    docs_with_spans = with_spans(texts, find_spans)
    return add_text_columns(
        docs_with_spans,
        "text",
        _remove_spans,
        f"n_words bigint, spans {SPAN_ARRAY_TYPE}, text string",
        also=["spans"],
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automaton(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        arrays = SuffixAutomaton.build(*_unpack_passages(shard))._asdict()
        yield pa.record_batch(
            {
                "shard": shard["shard"][:1],
                **{name: [values] for name, values in arrays.items()},
            }
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard_id,), batch in split_batches_by_key(batches, ["shard"]):
            yield _find_matching_spans(
                SuffixAutomaton(*automata.value[shard_id]), batch, min_words
            )

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<bigint>" for name in SuffixAutomaton._fields)]
    )
    automata_table = map_groups(
        passages.filter("has_later"),
        ["shard"],
        build_automaton,
        schema,
        order=["doc_id"],
    ).toArrow()
    rows = zip(*(column.to_numpy() for column in automata_table.columns))
    automata = passages.sparkSession.sparkContext.broadcast(
        {int(shard_id): arrays for shard_id, *arrays in rows}
    )
    return (
        passages.filter("has_earlier")
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, SPAN_SCHEMA)
    )


def _match_within_shards(passages: DataFrame, min_words: int) -> DataFrame:
    def match_shard(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton.build(
            *_unpack_passages(shard.filter(shard["has_later"]))
        )
        yield _find_matching_spans(
            automaton, shard.filter(shard["has_earlier"]), min_words
        )

    cross_doc_passages = passages.filter("has_earlier OR has_later")
    return map_groups(
        cross_doc_passages, ["shard"], match_shard, SPAN_SCHEMA, order=["doc_id"]
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, passages: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    words, offsets, doc_ids = _unpack_passages(passages)
    match_lengths = automaton.matching_statistics(words, offsets, doc_ids)
    last_positions = np.flatnonzero(match_lengths >= min_words)
    return to_document_spans(
        passages,
        offsets,
        last_positions + 1 - match_lengths[last_positions],
        last_positions + 1,
    )


def _unpack_passages(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(batch["content"])
    return (
        data.view(_WORD_DTYPE),
        offsets // _WORD_DTYPE.itemsize,
        batch["doc_id"].to_numpy(),
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(*utf8(texts))
    return words.hashes().view(_WORD_DTYPE), words.bounds


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    data, offsets = utf8(texts)
    words = split_words(data, offsets)
    row_indices, starts, ends = merge_span_lists(spans)
    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    word_starts = np.append(words.starts, len(data))
    byte_ends = np.minimum(
        word_starts[words.bounds[row_indices] + ends], offsets[row_indices + 1]
    )
    remaining = remove_byte_ranges(
        data, offsets, word_starts[words.bounds[row_indices] + starts], byte_ends
    )
    return (
        np.diff(words.bounds),
        build_span_lists(len(texts), row_indices, starts, ends),
        remaining.view(pa.string()),
    )
