"""Derive token-level labels for the span tagger from document-level labels.

A *cue* is a word or prefix that occurs in toxic documents far more often than expected by chance, and
rarely elsewhere. Tokens that match a cue in a toxic document are labeled toxic. No word list is used.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, octet_length, try_divide, when

from millrace.llm.arrays import (
    SPAN_ARRAY_TYPE,
    list_array,
    offsets_to_row_indices,
    build_span_lists,
)
from millrace.llm.minhash import build_shingle_sets, compute_signatures
from millrace.llm.tables import sample_rows, store, select_texts_by_id
from millrace.llm.texts import add_text_columns, chunk_batches
from millrace.llm.token_features import Tokens, tokenize_texts

_MIN_PURITY = 0.9
_HITS_PER_DOCUMENT = 3  # further matching words in the same document add no evidence
_SURE_EVIDENCE, _FAIR_EVIDENCE = 16.0, 7.0  # in nats
_SIGNATURE_LENGTH, _COPY_AGREEMENT = 16, 0.4


def label_tokens(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 1000,
    max_clean: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Build training examples with ``doc_id``, ``text`` and toxic ``spans``, in code points.

    Samples at most ``max_toxic`` toxic and ``max_clean`` clean documents according to ``labels`` (``doc_id``,
    and ``toxic``: 1 or 0). Null labels are ignored, and conflicting labels resolve to toxic.
    """
    docs = select_texts_by_id(docs)
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    doc_labels = store(doc_labels.join(docs, "doc_id", "left_semi"))
    sampled_labels = sample_rows(
        doc_labels.filter("toxic"), "doc_id", max_toxic, seed
    ).union(sample_rows(doc_labels.filter("NOT toxic"), "doc_id", max_clean, seed))
    sample = store(docs.join(broadcast(sampled_labels), "doc_id"))
    cues = _find_cues(
        sample.filter(
            ~col("doc_id").isin(_find_near_duplicates(sample.filter("toxic")))
        )
    )

    def find_cue_spans(texts: pa.Array, is_toxic: pa.Array) -> list[pa.Array]:
        tokens = tokenize_texts(texts)
        words = tokens.words
        rows = offsets_to_row_indices(tokens.words.bounds)
        toxic_mask = (
            np.isin(tokens.forms, cues).any(axis=1)[words.codes]
            & is_toxic.to_numpy(zero_copy_only=False)[rows]
        )
        starts, ends = (
            tokens.offsets(rows[toxic_mask], byte_offsets[toxic_mask])
            for byte_offsets in (words.starts, words.ends)
        )
        return [build_span_lists(len(texts), rows[toxic_mask], starts, ends)]

    return add_text_columns(
        sample, "text", find_cue_spans, f"spans {SPAN_ARRAY_TYPE}", also=["toxic"]
    ).drop("toxic")


def _find_near_duplicates(sample: DataFrame) -> list[int]:
    """Return the ids of near-duplicates of earlier documents, which would inflate the evidence for harmless words."""

    def compute_minhash(texts: pa.Array) -> list[list]:
        return [
            compute_signatures(
                *build_shingle_sets(texts, 3), _SIGNATURE_LENGTH, seed=0
            ).tolist()
        ]

    signatures_df = add_text_columns(
        sample, "text", compute_minhash, "sketch array<int>"
    )
    table = signatures_df.select("doc_id", "sketch").toArrow().sort_by("doc_id")
    signatures = np.array(table["sketch"].to_pylist())
    return [
        doc_id
        for row, doc_id in enumerate(table["doc_id"].to_pylist())
        if ((signatures[:row] == signatures[row]).mean(axis=1) >= _COPY_AGREEMENT).any()
    ]


def _find_cues(sample: DataFrame) -> np.ndarray:
    length = octet_length("text")
    toxic_fraction = sample.agg(
        try_divide(F.sum(when(col("toxic"), length)), F.sum(length))
    ).first()[0]
    if not toxic_fraction or toxic_fraction == 1:
        return np.empty(0, np.uint64)
    candidates = (
        sample.mapInArrow(
            _count_forms,
            "form bigint, kind bigint, n_hits bigint, n_toxic bigint, n_docs bigint",
        )
        .groupBy("form", "kind")
        .agg(*[F.sum(name).alias(name) for name in ("n_hits", "n_toxic", "n_docs")])
        .filter((col("n_toxic") > 1) & (col("n_toxic") >= _MIN_PURITY * col("n_docs")))
        .withColumn("doubt", (col("n_docs") - col("n_toxic")) * log("n_docs"))
        # Prune forms that cannot reach the threshold even if every hit has the maximum (short-document) surprisal.
        .filter(
            col("n_hits") * -math.log(toxic_fraction) - col("doubt") >= _FAIR_EVIDENCE
        )
        .toArrow()
        .sort_by(
            [("n_hits", "descending"), ("kind", "descending"), ("form", "ascending")]
        )
    )
    forms = candidates["form"].to_numpy().view(np.uint64)
    penalty = candidates["doubt"].to_numpy()
    if not len(forms):
        return np.empty(0, np.uint64)
    rows, form_indices, hits, doc_sizes = _count_hits_per_document(
        sample.filter("toxic"), forms
    )
    # Surprisal of a rare form occurring in a toxic document by chance; lower for long documents.
    surprisals = np.maximum(
        -np.log(toxic_fraction * np.maximum(doc_sizes / doc_sizes.mean(), 1)), 0
    )
    is_cue = (
        np.bincount(form_indices, surprisals[rows], len(forms)) - penalty
        >= _SURE_EVIDENCE
    )
    # Toxic documents not yet covered by a cue must contain another one, so use a lower threshold for them.
    while True:
        uncovered = ~np.isin(rows, rows[is_cue[form_indices]])
        rows = rows[uncovered]
        form_indices = form_indices[uncovered]
        hits = hits[uncovered]
        support = np.bincount(form_indices, surprisals[rows] * hits, len(forms))
        evidence = np.where(
            np.bincount(form_indices, minlength=len(forms)) > 1, support - penalty, 0
        )
        if evidence.max() < _FAIR_EVIDENCE:
            return forms[is_cue]
        is_cue[evidence.argmax()] = True


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts for each form: hits in toxic documents, and toxic and total document frequency."""
    for chunk in chunk_batches(batches, size=2**21):
        tokens = tokenize_texts(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        rows, word_codes = _distinct_words(tokens)
        for kind, column in enumerate(tokens.forms.T):
            forms, form_codes = np.unique(column.view(np.int64), return_inverse=True)
            pairs, hits = np.unique_counts(rows << 32 | form_codes[word_codes])
            form_indices = pairs % 2**32
            in_toxic = is_toxic[pairs >> 32]
            counts = {
                "n_hits": np.bincount(
                    form_indices, in_toxic * np.minimum(hits, _HITS_PER_DOCUMENT)
                ).astype(np.int64),
                "n_toxic": np.bincount(form_indices[in_toxic], minlength=len(forms)),
                "n_docs": np.bincount(form_indices),
            }
            yield pa.record_batch(
                {"form": forms, "kind": np.full(len(forms), kind), **counts}
            )


def _count_hits_per_document(
    toxic_docs: DataFrame, forms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, form index and capped count of distinct matching words per (document, form) match.

    The fourth array holds the total number of distinct words in each document.
    """
    sort_order = np.argsort(forms)

    def count_hits(texts: pa.Array) -> list:
        tokens = tokenize_texts(texts)
        candidate_indices = sort_order[
            np.searchsorted(forms[sort_order][:-1], tokens.forms)
        ]
        rows, word_codes = _distinct_words(tokens)
        word_indices, kinds = np.nonzero(
            (forms[candidate_indices] == tokens.forms)[word_codes]
        )
        pairs, hits = np.unique(
            rows[word_indices] << 32
            | candidate_indices[word_codes[word_indices], kinds],
            return_counts=True,
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        form_indices = (pairs % 2**32).astype(np.int32)
        hits = np.minimum(hits, _HITS_PER_DOCUMENT).astype(np.int8)
        return [
            list_array(form_indices, offsets),
            list_array(hits, offsets),
            np.bincount(rows, minlength=len(texts)),
        ]

    counts_df = add_text_columns(
        toxic_docs,
        "text",
        count_hits,
        "shown array<int>, hits array<tinyint>, size bigint",
    )
    table = (
        counts_df.select("doc_id", "shown", "hits", "size").toArrow().sort_by("doc_id")
    )
    form_indices, hits = (table[name].combine_chunks() for name in ("shown", "hits"))
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32), form_indices.value_lengths()
    )
    return (
        rows,
        form_indices.flatten().to_numpy(),
        hits.flatten().to_numpy(),
        table["size"].to_numpy(),
    )


def _distinct_words(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, word code) pairs as two arrays."""
    return np.divmod(
        np.unique_counts(
            offsets_to_row_indices(tokens.words.bounds) << 32 | tokens.words.codes
        ).values,
        2**32,
    )
