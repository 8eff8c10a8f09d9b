"""Helpers for salting keys and applying a function to size-bounded groups of rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, greatest, lit, pmod, sequence, xxhash64

from millrace.llm.arrays import find_run_offsets


def salt(key: Column | str, group_size: Column, bucket_size: int) -> Column:
    """Return a row's salt, splitting its group into buckets of at most roughly ``bucket_size``."""
    return pmod(xxhash64(key), num_salt_buckets(group_size, bucket_size))


def explode_salts(group_size: Column, bucket_size: int) -> Column:
    """Generate one row for every possible value of :func:`salt`."""
    return explode(
        sequence(lit(0).cast("bigint"), num_salt_buckets(group_size, bucket_size) - 1)
    )


def num_salt_buckets(group_size: Column, bucket_size: int) -> Column:
    """Return the number of buckets of roughly ``bucket_size`` needed for a group."""
    return greatest(ceil(group_size / bucket_size), lit(1))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``order``. The caller must limit the group size.

    Keys must be non-null integers. Unlike ``applyInArrow``, this transfers many small groups per batch.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_key = [], None
        for key, chunk in split_batches_by_key(batches, keys):
            if buffer and key != current_key:
                yield from func(pa.concat_batches(buffer))
                buffer = []
            buffer.append(chunk)
            current_key = key
        if buffer:
            yield from func(pa.concat_batches(buffer))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_partition, schema)
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the key changes, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        offsets = find_run_offsets(*columns).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield tuple(int(column[start]) for column in columns), batch.slice(
                start, end - start
            )
