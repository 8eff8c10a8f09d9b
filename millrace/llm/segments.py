"""Co-locate identical windows of a corpus in size-bounded shards without shuffling every window.

A window's *anchor* is its minimizer: the substring of a shorter, fixed length with the smallest hash.
Identical windows therefore have identical anchors. A *segment* is the text covered by consecutive
windows that share an anchor at the same position. Every window belongs to exactly one segment, and
there are far fewer segments than windows.

A segment with a unique anchor contains no duplicate window, and identical segments only need to be
checked once. The remaining segments are candidates (``Segments.contested``) and are hash-partitioned
into shards by anchor. Segments of a hot anchor that exceeds the shard size are split again using a
longer anchor, and finally the full window, at which point no candidates remain. Splitting never drops
a window.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, pmod, struct, xxhash64

from millrace.llm.arrays import (
    merge_spans,
    find_run_offsets,
    sliding_reduce,
    window_hashes,
)
from millrace.llm.id_filter import IdBloomFilter
from millrace.llm.tables import store, store_with_cleanup
from millrace.llm.texts import chunk_batches, utf8

# Converts texts into a flat symbol array and the offsets of each text within it.
SymbolReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"

_ANCHOR_SHARES = (0.32, 0.88, 1.0)
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Segments:
    """All segments that may contain a duplicate window. Positions are symbol offsets within a document."""

    # Every occurrence of each duplicated segment: doc_id, start, end, first_doc.
    copies: DataFrame
    # The first occurrence of each candidate segment: shard, doc_id, start, content, and whether a
    # different segment with the same anchor occurs in an earlier or later document (has_earlier, has_later).
    contested: DataFrame
    contested_symbols: int
    # For each anchor length, the later occurrences of has_earlier segments within their first document:
    # doc_id, the first occurrence's first_start and first_end, and the offset from it (shift).
    recurrences: Sequence[DataFrame]


def find_segments(
    docs: DataFrame,
    reader: SymbolReader,
    dtype: np.dtype,
    window_size: int,
    shard_size: int,
) -> Segments:
    """Segment ``docs`` (one row per ``doc_id``) and assign candidates to shards of about ``shard_size`` symbols."""
    if window_size < 1:
        raise ValueError("A window holds at least one symbol")

    def read_content(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(contents)
        return data.view(dtype), offsets // dtype.itemsize

    sources = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "0L AS origin", "string(text) AS content"
    )
    join_keys = ["doc_id"]
    duplicates = []
    recurrences = []
    candidate_dfs = []
    total_symbols = 0
    fits_shard = col("volume") <= shard_size
    for fraction in _ANCHOR_SHARES:
        shared = _find_shared_segments(
            _split_into_segments(
                sources, reader, window_size, math.ceil(fraction * window_size)
            )
        )
        end = (col("start") + col("length")).alias("end")
        duplicates.append(
            shared.filter("copies > 1").select("doc_id", "start", end, "first_doc")
        )
        recurrences.append(_find_recurrences(shared))
        candidates = store(
            _with_content(_find_first_occurrences(shared), sources, join_keys, reader)
        )
        candidate_dfs.append(candidates.filter(fits_shard))
        symbol_counts = dict(
            candidates.groupBy(fits_shard).agg(F.sum("length")).collect()
        )
        total_symbols += symbol_counts.get(True, 0)
        if False not in symbol_counts:
            break
        sources = candidates.filter(~fits_shard).select(
            "doc_id", col("start").alias("origin"), "content"
        )
        join_keys = ["doc_id", "origin"]
        reader = read_content
    shard = pmod(
        xxhash64("anchor"), max(1, math.ceil(total_symbols / shard_size))
    ).alias("shard")
    sharded = reduce(DataFrame.union, candidate_dfs).select(
        shard, "doc_id", "start", "content", "has_earlier", "has_later"
    )
    return Segments(
        reduce(DataFrame.union, duplicates), sharded, total_symbols, recurrences
    )


def to_document_spans(
    segments: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge spans over the concatenated segment contents and convert them to document offsets."""
    # Pad each segment by one position so spans from adjacent segments are not merged.
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + row_indices, ends + row_indices)
    padded_offsets = offsets + np.arange(len(offsets))
    row_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    shift = segments["start"].to_numpy()[row_indices] - padded_offsets[row_indices]
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row_indices),
            "start": starts + shift,
            "end": ends + shift,
        }
    )


def propagate_spans_to_recurrences(
    spans: DataFrame, recurrences: Sequence[DataFrame], window_size: int
) -> DataFrame:
    """Copy each span to every recurrence of its segment in that segment's first document.

    Each span must lie within a single segment.
    """
    # Bin the range join by span start, using window-sized bins, to keep the work linear in document length.
    bins = expr(
        f"explode(sequence(first_start DIV {window_size}, first_end DIV {window_size} - 1))"
    )
    # Process longer anchors first: their spans lie within segments of shorter anchors, which may also recur.
    for level in reversed(recurrences):
        binned_recurrences = store(level.withColumn("cell", bins))
        if binned_recurrences.isEmpty():
            continue
        spans = store(spans)
        joined = spans.withColumn("cell", expr(f"start DIV {window_size}")).join(
            binned_recurrences, ["doc_id", "cell"]
        )
        contained = joined.filter("start >= first_start AND end <= first_end")
        spans = spans.unionByName(
            contained.selectExpr(
                "doc_id", "start + shift AS start", "end + shift AS end"
            )
        )
    return spans


def with_spans(docs: DataFrame, find_spans: Callable[[], DataFrame]) -> DataFrame:
    """Add a ``spans`` array to each document, bounded in size by the document's length.

    A Bloom filter lets documents without spans skip the shuffle.
    """
    spans = collect_list(struct("start", "end")).alias("spans")
    spans_by_doc = store_with_cleanup(lambda: find_spans().groupBy("doc_id").agg(spans))
    bloom_filter = IdBloomFilter(spans_by_doc, "doc_id")
    docs_with_spans = bloom_filter.passing(docs).join(spans_by_doc, "doc_id", "left")
    return docs_with_spans.unionByName(
        bloom_filter.failing(docs), allowMissingColumns=True
    )


def _split_into_segments(
    sources: DataFrame, reader: SymbolReader, window_size: int, anchor_length: int
) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content"):
            symbols, offsets = reader(chunk["content"])
            if len(symbols) < window_size:
                continue
            run_starts, anchors = _find_anchor_runs(symbols, window_size, anchor_length)
            boundaries = np.unique(
                np.concatenate(
                    (
                        run_starts,
                        offsets,
                        np.maximum(offsets[1:] - window_size + 1, offsets[:-1]),
                    )
                )
            )
            row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            in_bounds = boundaries[:-1] + window_size <= offsets[row_indices + 1]
            row_indices = row_indices[in_bounds]
            starts = boundaries[:-1][in_bounds]
            ends = boundaries[1:][in_bounds] + window_size - 1
            digests = map(
                xxhash.xxh3_64_intdigest, _iter_segment_bytes(symbols, starts, ends)
            )
            origins = chunk["origin"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "anchor": anchors[
                        np.searchsorted(run_starts, starts, "right") - 1
                    ].view(np.int64),
                    "digest": np.fromiter(digests, np.uint64, len(row_indices)).view(
                        np.int64
                    ),
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "origin": origins,
                    "start": origins + starts - offsets[row_indices],
                    "length": ends - starts,
                }
            )

    return sources.mapInArrow(
        segment_batches,
        "anchor bigint, digest bigint, doc_id bigint, origin bigint, start bigint, length bigint",
    )


def _find_anchor_runs(
    symbols: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor hash of each run of windows sharing an anchor. Ties use the leftmost anchor."""
    batch_runs = []
    for batch_start in range(0, len(symbols) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = window_hashes(
            symbols[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1],
            anchor_length,
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = sliding_reduce(
            np.minimum, sort_keys, window_size - anchor_length + 1
        )
        starts = find_run_offsets(min_keys)[:-1]
        positions = (min_keys[starts] & _POSITION_MASK).astype(np.int64)
        batch_runs.append(
            (batch_start + starts, batch_start + positions, hashes[positions])
        )
    starts, positions, anchors = map(np.concatenate, zip(*batch_runs))
    run_offsets = find_run_offsets(positions)[:-1]
    return starts[run_offsets], anchors[run_offsets]


def _iter_segment_bytes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    data = symbols.tobytes()
    itemsize = symbols.itemsize
    return (
        data[start:end]
        for start, end in zip((starts * itemsize).tolist(), (ends * itemsize).tolist())
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments whose anchor occurs more than once, with duplicate counts and per-anchor statistics."""
    segments = store(segments)
    repeated_anchors = store(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    shared = store(segments.join(repeated_anchors, "anchor", "left_semi"))
    # Materialize the aggregates: Spark can only split a hot anchor's skewed partition when joining stored tables.
    duplicate_aggs = (count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
    segment_stats = store(
        shared.groupBy("anchor", "digest", "length").agg(*duplicate_aggs)
    )
    anchor_stats = segment_stats.groupBy("anchor").agg(
        F.sum("length").alias("volume"),
        F.min("first_doc").alias("earliest"),
        F.max("first_doc").alias("latest"),
    )
    return store(
        shared.join(
            segment_stats.join(store(anchor_stats), "anchor"),
            ["anchor", "digest", "length"],
        )
    )


def _find_first_occurrences(shared_segments: DataFrame) -> DataFrame:
    has_earlier = col("earliest") < col("doc_id")
    has_later = col("latest") > col("doc_id")
    return (
        shared_segments.filter("volume > length AND doc_id = first_doc")
        .groupBy(
            "anchor",
            "digest",
            "length",
            "doc_id",
            "volume",
            has_earlier.alias("has_earlier"),
            has_later.alias("has_later"),
        )
        .agg(F.min("origin").alias("origin"), F.min("start").alias("start"))
    )


def _find_recurrences(shared_segments: DataFrame) -> DataFrame:
    first_start = F.min("start").over(Window.partitionBy("anchor", "digest", "length"))
    return (
        shared_segments.filter(
            "copies > 1 AND doc_id = first_doc AND earliest < doc_id"
        )
        .withColumn("first_start", first_start)
        .filter("start > first_start")
        .selectExpr(
            "doc_id",
            "first_start",
            "first_start + length AS first_end",
            "start - first_start AS shift",
        )
    )


def _with_content(
    segments: DataFrame,
    sources: DataFrame,
    join_keys: Sequence[str],
    reader: SymbolReader,
) -> DataFrame:
    metadata = segments.select(
        "anchor", "doc_id", "start", "length", "volume", "has_earlier", "has_later"
    )

    def extract_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "content"):
            symbols, offsets = reader(chunk["content"])
            segment_batch = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            shifts = np.repeat(
                offsets[:-1] - chunk["origin"].to_numpy(),
                chunk["wanted"].value_lengths(),
            )
            starts = segment_batch["start"].to_numpy() + shifts
            contents = _iter_segment_bytes(
                symbols, starts, starts + segment_batch["length"].to_numpy()
            )
            yield segment_batch.append_column(
                "content", pa.array(contents, pa.binary())
            )

    segments_by_source = store(
        segments.groupBy(*join_keys).agg(
            collect_list(struct(*metadata.columns)).alias("wanted")
        )
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*metadata.dtypes, ("content", "binary")]
    )
    return (
        IdBloomFilter(segments_by_source, "doc_id")
        .passing(sources)
        .join(segments_by_source, list(join_keys))
        .mapInArrow(extract_content, schema)
    )
