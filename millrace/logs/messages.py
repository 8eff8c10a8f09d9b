"""Frequent message detection and log template mining."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    spark_partition_id,
    split,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.log_text import WILDCARD, extract_message, mask_variables
from millrace.functions.times import DAY, to_micros
from millrace.logs.parsing import with_message
from millrace.logs.selection import ERROR_MATCHER
from millrace.scratch import checkpoint_rows, checkpoint_and_count

SKETCH_MERGE_TASKS = 256


def find_frequent_messages(entries: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return messages with a relative frequency of at least ``min_support``, with estimated ``occurrences``.

    Only fixed-size frequent-item sketches are shuffled, regardless of message cardinality. The
    estimation error is less than a tenth of ``min_support``, so every message at or above the
    threshold is reported, and none below half of it.
    """
    max_items_tracked = math.ceil(30 / min_support)
    top_k = math.ceil(2 / min_support)
    messages = with_message(entries).filter(col("message").isNotNull())
    partial_sketches = (
        messages.withColumn("merge_task", spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(message, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    top_messages = merged_sketch.select(
        estimates.alias("message", "occurrences"), "total"
    )
    return top_messages.filter(col("occurrences") >= col("total") * min_support * 0.75)


def mine_templates(
    entries: DataFrame, min_variants: int = 4, new_within: timedelta = DAY
) -> DataFrame:
    """Mine message templates, assigning each entry to exactly one.

    Words containing digits are masked by rule. Other variables are inferred: where ``min_variants``
    or more templates differ in only one word, that word is replaced with ``<*>``. This repeats
    until no more templates merge.

    ``example_values`` holds the variable parts of ``example``. A template ``is_new`` if it first
    appeared within ``new_within`` of the latest entry.
    """
    if min_variants < 2:
        raise ValueError(f"A variable needs at least two variants, not {min_variants}")
    messages = with_message(entries).withColumn(
        "example", extract_message(col("message"), col("line"))
    )
    entry_templates = messages.select(
        mask_variables(col("example")).alias("template"),
        lit(1).alias("entries"),
        ERROR_MATCHER.condition().eqNullSafe(True).cast("int").alias("error_entries"),
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        "example",
    )
    templates = checkpoint_rows(_merge_duplicate_templates(entry_templates))
    while (generalized := _generalize_templates(templates, min_variants)) is not None:
        templates = checkpoint_rows(_merge_duplicate_templates(generalized))

    variable_values = zip_with(
        split("template", " "),
        regexp_extract_all("example", lit(r"\S+"), 0),
        lambda word, example_word: when(word.contains(WILDCARD), example_word),
    )
    age = templates.agg(F.max(unix_micros("last_seen"))).scalar() - unix_micros(
        "first_seen"
    )
    return templates.select(
        xxhash64("template").alias("template_id"),
        *templates.columns,
        size(array_compact(variable_values)).alias("variables"),
        to_json(array_compact(variable_values)).alias("example_values"),
        (age < to_micros(new_within)).alias("is_new"),
    )


def _merge_duplicate_templates(templates: DataFrame) -> DataFrame:
    return templates.groupBy("template").agg(
        F.sum("entries").alias("entries"),
        F.sum("error_entries").alias("error_entries"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame | None:
    """Replace each template's most variable word with a wildcard, or return None if no word has enough variants."""
    slots = _find_candidate_slots(templates)
    variant_counts = slots.groupBy("context").agg(count("*").alias("variants"))
    variable_contexts, n_contexts = checkpoint_and_count(
        variant_counts.filter(col("variants") >= min_variants), lit(True)
    )
    if not n_contexts:
        return None
    best_slots = (
        slots.filter(col("word") != WILDCARD)
        .join(variable_contexts, "context")
        .groupBy("key")
        .agg(max_by("index", struct("variants", "index")).alias("variable"))
    )
    words = transform(
        split("template", " "),
        lambda word, index: when(index == col("variable"), WILDCARD).otherwise(word),
    )
    templates_with_slots = templates.join(best_slots, _key() == col("key"), "left")
    return templates_with_slots.withColumn("template", array_join(words, " "))


def _find_candidate_slots(templates: DataFrame) -> DataFrame:
    """Return one row per word that could become a variable, with a ``context`` hash of the other words.

    Templates that differ only in that word share a ``context``, so a group-by replaces pairwise
    comparison. A template's only remaining literal word is never a candidate.
    """
    words = split("template", " ")
    hashes = transform(words, lambda word, index: xxhash64(index, word))
    slots = templates.select(
        _key().alias("key"),
        aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)).alias(
            "whole"
        ),
        size(F.filter(words, _is_literal)).alias("fixed_words"),
        words.alias("words"),
    ).select("key", "whole", "fixed_words", posexplode("words").alias("index", "word"))
    context_hash = col("whole").bitwiseXOR(xxhash64("index", "word"))
    has_other_literal = col("fixed_words") > _is_literal(col("word")).cast("int")
    return slots.filter(has_other_literal).withColumn("context", context_hash)


def _is_literal(word: Column) -> Column:
    return ~word.contains(WILDCARD)


def _key() -> Column:
    return unhex(md5("template"))
