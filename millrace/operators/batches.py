"""Apply user-defined transformations to complete, sorted batches of records."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small results are buffered until they reach this size, then returned to Spark together.
_RESULT_BYTES = 2**20


@dataclass(frozen=True)
class BatchTransform:
    """A user-defined transformation applied to one batch at a time.

    ``apply`` is called once per batch with all of its rows, in order, as an iterator of Arrow chunks.
    It yields chunks that match ``schema``. Memory usage is constant regardless of batch size, unless
    the function itself retains its chunks.
    """

    apply: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]
    schema: str

    @classmethod
    def of_frames(
        cls, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
    ) -> "BatchTransform":
        """Wrap a function that takes a whole batch as a pandas DataFrame, preserving column types and nulls."""

        def apply_in_pandas(chunks: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
            pdf = pa.Table.from_batches(chunks).to_pandas(types_mapper=pd.ArrowDtype)
            return pa.Table.from_pandas(func(pdf), preserve_index=False).to_batches()

        return cls(apply_in_pandas, schema)


def transform_batches(
    df: DataFrame, batch_col: str, order_col: str, transform: BatchTransform
) -> DataFrame:
    """Apply a transformation to each group of rows with the same non-null ``batch_col``, sorted by ``order_col``.

    All batches use the same code path. Spark sorts each one, spilling if needed, and a single task
    streams it through the function, since arbitrary order-dependent code cannot be parallelized.
    """
    spark = df.sparkSession
    spark_schema = StructType.fromDDL(transform.schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for _, batch_chunks in groupby(
            _split_at_batch_boundaries(chunks, batch_col),
            lambda chunk: chunk[batch_col][0],
        ):
            for result in transform.apply(batch_chunks):
                buffer.append(
                    result
                    if result.schema == arrow_schema
                    else result.select(arrow_schema.names).cast(arrow_schema)
                )
                buffer_bytes += result.nbytes
                if buffer_bytes >= _RESULT_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Python calls dominate the cost, not data size, so set the partition count to prevent AQE coalescing.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    ordered = (
        df.where(col(batch_col).isNotNull())
        .repartition(num_partitions, batch_col)
        .sortWithinPartitions(batch_col, order_col)
    )
    return ordered.mapInArrow(transform_partition, spark_schema)


def _split_at_batch_boundaries(
    chunks: Iterator[pa.RecordBatch], batch_col: str
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for start, end in pairwise(
            [0, *pc.run_end_encode(chunk[batch_col]).run_ends.to_pylist()]
        ):
            yield chunk[start:end]


def _number_and_forward_fill(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    last_value = pa.nulls(1, pa.float64())
    for chunk in chunks:
        raw_values = chunk["value"]
        filled_values = pc.fill_null_forward(
            pa.concat_arrays([last_value, raw_values])
        )[1:]
        yield pa.record_batch(
            {
                "row_id": chunk["row_id"],
                "run_id": chunk["run_id"],
                "position": np.arange(len(chunk)) + row_offset + 1,
                "value": filled_values,
                "filled": pc.and_(raw_values.is_null(), filled_values.is_valid()),
            }
        )
        row_offset = row_offset + len(chunk)
        last_value = filled_values[-1:]


# Assigns row numbers within a run and forward-fills null values.
NUMBER_AND_FORWARD_FILL = BatchTransform(
    _number_and_forward_fill,
    "row_id bigint, run_id bigint, position bigint, value double, filled boolean",
)
