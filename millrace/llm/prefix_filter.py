"""Prefix filtering for an exact set similarity join across groups of shingle sets.

All sets use one global shingle order, rarest first. The overlap of two sets is at most the length of
either suffix starting at their first common shingle. Similar sets therefore share a shingle in a short
*prefix* of both, and its position bounds the size of a matching set (Xiao et al., 2008).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    desc,
    explode,
    row_number,
)

from millrace.llm.arrays import list_array
from millrace.llm.tables import store
from millrace.llm.texts import utf8


def find_shared_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``shingle`` that could be the first one a set shares with a similar set in another group.

    ``sets`` has ``node``, ``group``, ``size`` and ``shingles``. ``reach`` is the maximum size of the matching set.
    """

    def decode_shingles(shingles: pa.Array) -> pa.Array:
        data, offsets = utf8(shingles)
        return list_array(data.view(np.int64), offsets // 8)

    shingle = explode(
        arrow_udf(decode_shingles, "array<bigint>").asNondeterministic()("shingles")
    )
    exploded = sets.select("node", "group", "size", shingle.alias("shingle"))
    # Shingles unique to one group sort first, so they can be dropped without being ranked.
    is_cross_group = (F.min("group") < F.max("group")).alias("across_groups")
    frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("holders"), is_cross_group
    )
    shared = store(frequencies.filter("across_groups").select("shingle", "holders"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    max_match_size = f"remaining * {threshold.numerator + threshold.denominator}L DIV {threshold.numerator} - size"
    return (
        exploded.join(shared, "shingle")
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .filter(
            col("remaining") * threshold.denominator
            >= col("size") * threshold.numerator
        )
        .selectExpr(
            "shingle",
            "node",
            "group",
            "size",
            f"{max_match_size if threshold else 2**63 - 1} AS reach",
        )
    )


def find_candidate_groups(prefixes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``group`` of greater volume that may contain a similar set.

    ``volumes`` has each ``group`` and its ``volume`` (total shingles). The result also has ``size`` and ``host_volume``.
    """
    probes = store(
        prefixes.join(volumes, "group").withColumn("early", col("reach") >= col("size"))
    )
    targets = store(
        probes.groupBy(
            "shingle", col("group").alias("host"), col("volume").alias("host_volume")
        ).agg(
            F.min("size").alias("host_size"),
            F.max("reach").alias("host_reach"),
            bool_or("early").alias("host_early"),
        )
    )
    # A pair's smaller set must have reach >= size ("early"), so boilerplate that is early in no set yields no pairs.
    matches = probes.filter("early").join(targets, "shingle")
    matches = matches.union(
        probes.filter("NOT early").join(targets.filter("host_early"), "shingle")
    )
    return (
        matches.filter("size <= host_reach AND host_size <= reach")
        .filter("volume < host_volume OR volume = host_volume AND group < host")
        .select("node", "size", col("host").alias("group"), "host_volume")
        .distinct()
    )
