"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, xxhash64

from millrace.llm.arrays import (
    SPAN_ARRAY_TYPE,
    lengths_to_offsets,
    list_array,
    merge_span_lists,
    merge_spans,
    offsets_to_row_indices,
    build_span_lists,
)
from millrace.llm.crf import ChainCrf, forward_backward
from millrace.llm.tables import sample_rows, store
from millrace.llm.texts import add_text_columns, chunk_batches
from millrace.llm.token_features import PREFIX_BYTES, Tokens, tokenize_texts

_FEATURE_BITS = 21
_SEQUENCE_TOKENS = 16


def fit_span_tagger(
    examples: DataFrame, max_tokens: int = 300_000, penalty: float = 0.05, seed: int = 0
) -> ChainCrf:
    """Fit the tagger on ``examples`` with a unique ``doc_id``, ``text`` and toxic ``spans`` in code points.

    Spans may come from annotators or from :func:`~millrace.llm.toxic_cues.label_tokens`. Texts are split
    into short sequences, which are sampled up to ``max_tokens`` in total. At most a quarter of that budget
    goes to sequences containing a span, and sample weights correct the resulting bias. If the examples
    contain no spans, the tagger predicts none.
    """
    schema = "doc_id bigint, first bigint, features array<int>, tags array<boolean>"
    sequences = examples.select("doc_id", "text", "spans").mapInArrow(
        _build_tagged_sequences, schema
    )
    sequences = store(
        sequences.withColumns(
            {"key": xxhash64("doc_id", "first"), "marked": array_contains("tags", True)}
        )
    )
    class_counts = {True: 0, False: 0} | dict(
        sequences.groupBy("marked").count().collect()
    )
    max_sequences = max_tokens // _SEQUENCE_TOKENS
    n_positive = min(class_counts[True], max_sequences // 4)
    sample = sample_rows(sequences.filter("marked"), "key", n_positive, seed).union(
        sample_rows(
            sequences.filter("NOT marked"), "key", max_sequences - n_positive, seed
        )
    )
    table = sample.toArrow().sort_by("key")
    is_positive = table["marked"].to_numpy()
    tags = table["tags"].combine_chunks()
    sample_weights = np.where(
        is_positive,
        class_counts[True] / max(n_positive, 1),
        class_counts[False] / max(len(table) - n_positive, 1),
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PREFIX_BYTES) + 1)
    )
    offsets = lengths_to_offsets(tags.value_lengths().to_numpy())
    return ChainCrf.fit(
        features,
        tags.flatten().to_numpy(zero_copy_only=False),
        offsets,
        sample_weights,
        2**_FEATURE_BITS,
        penalty,
    )


def score_toxicity(
    docs: DataFrame, tagger: ChainCrf, span_threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_spans``: half-open ranges of ``text`` in code points.

    A span is a run of tokens whose marginal probability of being toxic is at least ``span_threshold``.
    The score is the noisy-OR of the squared marginals, so one high-probability token raises it while low
    probabilities across a long text contribute little. Null, empty and tokenless texts score 0, and long
    texts are not truncated. Rows are scored independently, without a shuffle. Duplicate rows are
    preserved, and existing columns with the output names are replaced.
    """

    def score_texts(texts: pa.Array) -> tuple:
        tokens = tokenize_texts(texts)
        words = tokens.words
        rows = offsets_to_row_indices(tokens.words.bounds)
        marginals, _, _ = forward_backward(
            tagger.emissions(_features(tokens))[words.codes],
            tagger.coupling,
            words.bounds,
        )
        log_prob_clean = np.bincount(
            rows, np.log1p(-np.minimum(marginals**2, 1 - 1e-15)), len(texts)
        )
        toxic_indices = np.flatnonzero(marginals >= span_threshold)
        # Leave a one-position gap after each text so that spans from adjacent texts do not merge.
        padded_indices = toxic_indices + rows[toxic_indices]
        starts, ends = merge_spans(padded_indices, padded_indices + 1)
        starts, last_tokens = (
            toxic_indices[np.searchsorted(padded_indices, starts)],
            toxic_indices[np.searchsorted(padded_indices, ends - 1)],
        )
        offsets = (
            tokens.offsets(rows[starts], byte_offsets)
            for byte_offsets in (words.starts[starts], words.ends[last_tokens])
        )
        return np.abs(np.expm1(log_prob_clean)), build_span_lists(
            len(texts), rows[starts], *offsets
        )

    return add_text_columns(
        docs, "text", score_texts, f"score double, toxic_spans {SPAN_ARRAY_TYPE}"
    )


def _features(tokens: Tokens) -> np.ndarray:
    return (tokens.forms >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _build_tagged_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        tokens = tokenize_texts(chunk["text"])
        words, rows = tokens.words, offsets_to_row_indices(tokens.words.bounds)
        span_rows, span_starts, span_ends = merge_span_lists(chunk["spans"])
        starts, ends = (
            rows << 32 | tokens.offsets(rows, byte_offsets)
            for byte_offsets in (words.starts, words.ends)
        )
        n_spans_started = np.searchsorted(span_rows << 32 | span_starts, ends)
        tags = n_spans_started > np.searchsorted(
            span_rows << 32 | span_ends, starts, "right"
        )
        token_positions = np.arange(len(rows)) - words.bounds[rows]
        sequence_starts = np.flatnonzero(token_positions % _SEQUENCE_TOKENS == 0)
        offsets = np.append(sequence_starts, len(rows))
        features = _features(tokens)[words.codes]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows[sequence_starts]),
                "first": token_positions[sequence_starts],
                "features": list_array(features.ravel(), offsets * features.shape[1]),
                "tags": list_array(tags, offsets),
            }
        )
