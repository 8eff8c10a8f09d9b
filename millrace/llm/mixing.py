"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of blocks with equal word counts. Blocks are allocated to sources in descending
order of the quotients of target over 1, 3, 5 and so on. Every prefix of that order is proportional,
so splitting it into shards gives each shard an integer quota per source that mirrors the overall mix.
Each source fills its quotas from its own blocks: its documents are concatenated in seeded random
order, repeated for each additional epoch, and split into blocks. As a result, no word is repeated
until the source is exhausted, and at most one document per source is truncated.

Only ids and sizes are shuffled, and all running totals are computed over balanced range partitions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from millrace.llm.tables import deduplicate_by_id, store
from millrace.llm.texts import WHITESPACE_PATTERN, word_count
from millrace.operators.ordering import (
    RunningAggregate,
    add_running_aggregates,
    add_row_numbers,
)

WeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. The source join key is ``source_number``, the rank in code point order with nulls last."""

    docs: DataFrame  # the input, deduplicated by id
    documents: DataFrame  # doc_id, source_number, size, source_size, target
    sources: DataFrame  # source, source_number, source_size, weight, target
    blocks: DataFrame  # source_number, block, shard
    pieces: DataFrame  # shard, source_number, block, doc_id, epoch, first_word, n_words
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        counts = self.blocks.groupBy("shard", "source_number").agg(
            count("*").alias("quota")
        )
        return counts.join(self.sources, "source_number").select(
            "shard", "source", "quota"
        )

    def taken(self) -> DataFrame:
        """Return every document with ``taken``, its word count in the mix including repeats."""
        word_counts = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(word_counts, "doc_id", "left").fillna(0, "taken")

    def corpus(self) -> DataFrame:
        """Return the mixed corpus: one ``docs`` row per sampled document and epoch, truncated if partly sampled."""
        copies = self.pieces.groupBy("doc_id", "epoch").agg(
            F.sum("n_words").alias("n_words")
        )
        copies_with_sizes = copies.join(self.documents, "doc_id")
        joined = self.docs.select("doc_id", struct("*").alias("row")).join(
            copies_with_sizes, "doc_id"
        )
        words = split(
            "row.text", f"(?<!^|{WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
        )
        truncated_text = array_join(F.slice(words, 1, col("n_words").cast("int")), "")
        text = when(col("n_words") < col("size"), truncated_text).otherwise(
            col("row.text")
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def cycled_weights(weights: Sequence[float]) -> WeightFn:
    """Return a weight function that cycles through ``weights`` in source order."""
    index = ((col("source_number") - 1) % len(weights)).cast("int")
    return lambda sources: sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[index]
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Return a weight function that looks up weights by source name."""
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = coalesce(
        try_element_at(weight_map, col("source")).cast("double"), lit(float(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    The budget is split across sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. ``block_words`` defaults to 1,024, or fewer if
    the smallest target needs finer granularity.

    A null source is treated as a regular source and sorts last. Null or empty texts have size 0 and
    are never sampled; long texts span multiple blocks. Quotient ties go to the earlier source. Rows
    with a null id are dropped, the rest are deduplicated by id, and other columns pass through. Empty
    input produces an empty mix. The result depends on the seed, not on the partitioning.
    """
    docs = deduplicate_by_id(docs)
    sizes = store(
        docs.select("doc_id", word_count(col("text")).alias("size"), "source")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = add_row_numbers(
        totals, [], [asc_nulls_last("source")]
    ).withColumnRenamed("position", "source_number")
    sources = store(_with_targets(store(weight_fn(numbered)), budget_share, max_epochs))

    active_sources = sources.filter("target > 0")
    total_words, min_target, n_sources = active_sources.agg(
        F.sum(F.round("target")), F.min("target"), count("*")
    ).first()
    block_words = block_words or _choose_block_size(total_words or 0, min_target or 0)
    allocated = _allocate_blocks(
        active_sources,
        (total_words or 0) / block_words,
        n_sources,
        block_words,
        max_epochs,
    )
    blocks = store(
        allocated.select(
            "source_number",
            "block",
            expr(f"(position - 1) div {shard_blocks}").alias("shard"),
        )
    )

    documents = sizes.join(
        sources, sizes["source"].eqNullSafe(sources["source"])
    ).select("doc_id", "source_number", "size", "source_size", "target")
    doc_offsets = add_running_aggregates(
        documents.withColumn("luck", xxhash64("doc_id", lit(seed))),
        ["source_number"],
        ["luck", "doc_id"],
        {"end": RunningAggregate("sum", col("size"))},
    )
    pieces = _split_into_blocks(doc_offsets, block_words, max_epochs).join(
        blocks, ["source_number", "block"]
    )
    return MixPlan(docs, documents, sources, blocks, pieces, block_words)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: the lesser of a source's cap and its weight times the scale factor that uses up the budget.

    Sources reach their caps in order of size per weight. Capping any prefix of that order gives a
    lower bound on the scale factor, so the maximum matches the result of iterative redistribution.
    """
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = add_running_aggregates(
        sources.filter("weight > 0").withColumn(
            "room", col("source_size") / col("weight")
        ),
        [],
        ["room", "source_number"],
        {
            "size_so_far": RunningAggregate("sum", col("source_size")),
            "open_weight": RunningAggregate("sum", col("weight"), from_end=True),
        },
    )
    capped_words = max_epochs * (col("size_so_far") - col("source_size"))
    scale = (
        running_totals.agg(F.max((budget - capped_words) / col("open_weight"))).first()[
            0
        ]
        or 0.0
    )
    uncapped_target = scale * greatest("weight", lit(0.0))
    return sources.withColumn(
        "target",
        least(uncapped_target, (max_epochs * col("source_size")).cast("double")),
    )


def _choose_block_size(total_words: float, min_target: float) -> int:
    """Choose a block size of up to 1,024 words, aiming for 128+ blocks per source within about a million total."""
    return min(1024, max(1, int(min_target / 128), math.ceil(total_words / 2**20)))


def _allocate_blocks(
    sources: DataFrame,
    n_blocks: float,
    n_sources: int,
    block_words: int,
    max_epochs: int,
) -> DataFrame:
    """Return one row per allocated block, with its global ``position`` in the mix."""
    # Each source loses at most half a block to rounding, which bounds what any other source can gain.
    max_blocks = ceil(col("target") / block_words * (1 + n_sources / max(n_blocks, 1)))
    available = ceil(max_epochs * col("source_size") / block_words)
    start = explode(
        sequence(lit(0).cast("bigint"), least(max_blocks, available) - 1, lit(4096))
    )
    # Generate candidate blocks in chunks to spread a large source across many tasks.
    chunks = sources.select(
        "source_number",
        "target",
        least(max_blocks, available).alias("claims"),
        start.alias("first"),
    )
    candidates = chunks.repartition("source_number", "first").select(
        "source_number",
        "target",
        explode(sequence("first", least(col("first") + 4096, "claims") - 1)).alias(
            "block"
        ),
    )
    quotients = candidates.select(
        "source_number",
        "block",
        (col("target") / (2 * col("block") + 1)).alias("quotient"),
    )
    ranked = add_row_numbers(quotients, [], [desc("quotient"), "source_number"])
    return ranked.filter(col("position") <= math.floor(n_blocks + 0.5))


def _split_into_blocks(
    doc_offsets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return the word range each document would contribute to each block of its source, for every epoch."""
    start = col("epoch") * col("source_size") + col("end") - col("size")
    first = greatest(col("block") * block_words - col("start"), lit(0))
    last = least((col("block") + 1) * block_words - col("start"), "size")
    return (
        doc_offsets.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("start", start)
        .withColumn(
            "block",
            expr(
                f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
            ),
        )
        .select(
            "source_number",
            "block",
            "doc_id",
            "epoch",
            first.alias("first_word"),
            (last - first).alias("n_words"),
        )
    )
