"""Vectorized byte- and word-level operations on text batches. Null texts are treated as empty strings."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.arrays import lengths_to_offsets, find_run_offsets

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2**19


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of text to bound memory usage."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = find_run_offsets(np.cumsum(lengths, dtype=np.int64) // size)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def add_text_columns(
    df: DataFrame,
    column: str,
    compute: Callable[..., Sequence],
    schema: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to chunks of texts and add its output columns, replacing any with the same names.

    Only the text column and the columns in ``also`` are serialized to Python; all others stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_batch(*inputs: pa.Array) -> pa.Array:
        results = (
            compute(*chunk.columns)
            for chunk in chunk_batches([pa.record_batch(list(inputs), ["text", *also])])
        )
        typed_results = (
            [pa.array(values, field.type) for values, field in zip(result, arrow_type)]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=list(arrow_type))
                for arrays in typed_results
            ]
        )

    # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
    compute_udf = arrow_udf(compute_batch, output_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, compute_udf(col(column).cast("string"), *also))
    return (
        result_df.drop(*output_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def within(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | within(data, "\t", "\r")


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data + within(data, "A", "Z") * np.uint8(32)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order."""

    bounds: np.ndarray  # text offsets, in words
    starts: np.ndarray  # byte offset of each word from the start of the first text
    ends: np.ndarray
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across tasks."""
        return hash_values_64(self.vocabulary)[self.codes]


def split_words(
    data: np.ndarray, offsets: np.ndarray, separator_mask: np.ndarray | None = None
) -> Words:
    """Split the output of :func:`utf8` into words, on whitespace by default."""
    in_word = ~(is_whitespace(data) if separator_mask is None else separator_mask)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        np.searchsorted(starts, offsets),
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def hash_values_64(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_values_128(values: pa.Array) -> list[bytes]:
    """Return a 128-bit hash of each binary value. Collision risk is negligible even for trillions of values."""
    return list(map(xxhash.xxh3_128_digest, values.to_numpy(zero_copy_only=False)))


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. Ranges must be sorted, disjoint and each within a single text."""
    segment_lengths = np.diff(
        np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
