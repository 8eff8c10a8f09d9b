"""Fixed-size sketches for approximate distinct counts at any cardinality."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take about 16 KB and give a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)
