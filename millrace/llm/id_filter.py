"""Pre-filter a large table against a set of ids without a shuffle."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.llm.tables import store

# The filter is broadcast, so cap its size in 64-bit words regardless of the number of ids.
MAX_WORDS = 2**22
_IDS_PER_WORD = 8
_BITS_PER_ID = 4


class IdBloomFilter:
    """A Bloom filter on a join key, used to shuffle only the rows that may match.

    It has no false negatives and a false positive rate of about 3%. Above 33 million ids the rate grows,
    leaving more work for the exact join that follows. ``ids`` is evaluated more than once.
    """

    def __init__(self, ids: DataFrame, key: str):
        self.ids, self.key = ids.select(key), key
        self.n_words = min(max(math.ceil(ids.count() / _IDS_PER_WORD), 1), MAX_WORDS)
        word_index, mask = self._place(key)
        self.words = store(
            ids.groupBy(word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .repartition(1)
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``ids`` (exact semi join)."""
        return self.passing(df).join(self.ids, self.key, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``ids`` (exact anti join)."""
        return self.failing(df).unionByName(
            self.passing(df).join(self.ids, self.key, "left_anti")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in ``ids``, including false positives."""
        return self._tested(df).filter("passes").select("row.*")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose key is definitely not in ``ids``."""
        return self._tested(df).filter("NOT passes").select("row.*")

    def _tested(self, df: DataFrame) -> DataFrame:
        word_index, mask = self._place(f"row.{self.key}")
        joined = df.select(struct("*").alias("row")).join(
            broadcast(self.words), word_index == col("word"), "left"
        )
        return joined.select(
            "row", (zeroifnull("bits").bitwiseAND(mask) == mask).alias("passes")
        )

    def _place(self, key: str) -> tuple[Column, Column]:
        bits = [
            expr(f"shiftleft(1L, hash(bigint({key}), {seed}))")
            for seed in range(_BITS_PER_ID)
        ]
        return pmod(xxhash64(col(key).cast("bigint")), self.n_words), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )
