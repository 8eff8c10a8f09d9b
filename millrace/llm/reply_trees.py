"""Convert reply trees into training conversations using only DataFrame operations.

Ancestors are found by pointer doubling: each self-join doubles the distance covered towards the root,
so a tree of depth ``d`` takes ``log2(d)`` joins. Each leaf then holds the length and score of its
root-to-leaf path. The top-ranked paths of each tree are expanded with the same ancestor tables, from
the largest step down. Other paths are never expanded, and message text is joined only at the end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    length,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from millrace.llm import chat_template
from millrace.scratch import checkpoint_and_count

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "score"]


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert flat rows (``conv_id``, ``turn``, ``role``, ``text``) into messages linked to the previous turn.

    Every row becomes a message, including duplicates. Ties on ``turn`` are broken by role, then text.
    Null turns sort last.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    position = row_number().over(turn_window)
    return filled.select(
        col("conv_id").alias("tree_id"),
        position.alias("message_id"),
        nullif(position - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, learn_to_stop: bool = False
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per row.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths
    are ranked by mean score, with ties broken by longer path, then smaller leaf ID. Returns ``tree_id``,
    the 1-based ``branch``, ``leaf_id``, ``score``, the formatted ``text`` and ``loss_spans``: the half-open
    code point ranges of the assistant messages, including the end marker if ``learn_to_stop`` is set.

    A null role or text is treated as empty, and a null or NaN score as 0. A message whose parent is null
    or missing is a root. Messages in or below a cycle, or with a null tree or message ID, are dropped.
    Rows with the same IDs are deduplicated, keeping the highest score. Texts and paths are never
    truncated, but each conversation must fit in one row. Other columns are ignored, and empty input
    returns no rows.
    """
    messages = _deduplicate_messages(messages)
    ancestor_tables = _build_ancestor_tables(messages)
    parents = (
        ancestor_tables[0]
        .select("tree_id", col("above").alias("message_id"))
        .distinct()
    )
    paths = (
        ancestor_tables[-1]
        .filter(col("above").isNull())
        .join(parents, _MESSAGE_KEYS, "left_anti")
    )
    score = col("total") / col("length")
    rank = row_number().over(
        Window.partitionBy("tree_id").orderBy(
            score.desc(), desc("length"), "message_id"
        )
    )
    leaves = paths.select(
        *_MESSAGE_KEYS,
        rank.alias("branch"),
        col("message_id").alias("leaf_id"),
        score.alias("score"),
    )
    path_nodes = _expand_paths(
        leaves.filter(col("branch") <= branches), ancestor_tables[:-1]
    )
    return _format_conversations(
        path_nodes.join(messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS),
        learn_to_stop,
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    projected = messages.select(
        *_MESSAGE_KEYS, "parent_id", "role", "text", col("score").cast("double")
    )
    filled = projected.dropna(subset=_MESSAGE_KEYS).fillna(
        {"role": "", "text": "", "score": 0.0}
    )
    dedup_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        desc("score"), "parent_id", "role", "text"
    )
    return (
        filled.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .drop("copy")
    )


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-doubling level.

    Level ``k`` holds each message's ancestor ``2**k`` steps up (``above``), and the ``length`` and
    ``total`` score of the path to it.
    """
    base_level = messages.select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("above"),
        lit(1).cast("bigint").alias("length"),
        col("score").alias("total"),
    )
    has_ancestor = col("above").isNotNull()
    level, n_pending = checkpoint_and_count(base_level, has_ancestor)
    levels, prev_n_pending = [level], None
    # Each join resolves at least one message, so an unchanged count means only cycles remain.
    while n_pending not in (0, prev_n_pending):
        ancestors = level.select(
            "tree_id",
            col("message_id").alias("above"),
            struct("above", "length", "total").alias("upper"),
        )
        doubled = (
            level.filter(has_ancestor)
            .join(ancestors, ["tree_id", "above"], "left")
            .select(
                *_MESSAGE_KEYS,
                "upper.above",
                *[
                    (col(name) + coalesce(f"upper.{name}", lit(0))).alias(name)
                    for name in ("length", "total")
                ],
            )
        )
        prev_n_pending = n_pending
        level, n_pending = checkpoint_and_count(
            level.filter(~has_ancestor).unionByName(doubled).hint("rebalance"),
            has_ancestor,
        )
        levels.append(level)
    return levels


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return every message on each leaf's path, with its distance from the leaf as ``height``."""
    path_nodes = leaves.withColumn("height", lit(0).cast("bigint"))
    for exponent, level in reversed(list(enumerate(ancestor_tables))):
        ancestor = struct(
            col("above").alias("message_id"),
            (col("height") + 2**exponent).alias("height"),
        )
        path_nodes = (
            path_nodes.join(
                level.select(*_MESSAGE_KEYS, "above").dropna(), _MESSAGE_KEYS, "left"
            )
            .select(
                *_BRANCH_COLUMNS,
                inline(array(struct("message_id", "height"), ancestor)),
            )
            .filter(col("message_id").isNotNull())
        )
    return path_nodes


def _format_conversations(turns: DataFrame, learn_to_stop: bool) -> DataFrame:
    role = col("role")
    turn_parts = turns.withColumns(
        {
            "opener": chat_template.opener(role),
            "body": chat_template.escape(col("text")),
            "closer": chat_template.closer(role),
        }
    )
    branch_window = Window.partitionBy("tree_id", "branch").orderBy(desc("height"))
    turn_length = length("opener") + length("body") + length("closer")
    turn_end = F.sum(turn_length).over(branch_window) + len(chat_template.START)
    body_end = col("turn_end") - length("closer")
    span = struct(
        (body_end - length("body")).cast("int").alias("start"),
        (col("turn_end") if learn_to_stop else body_end).cast("int").alias("end"),
    )
    turn = struct(
        "height",
        concat("opener", "body", "closer").alias("text"),
        when(role == "assistant", span).alias("span"),
    )
    conversations = (
        turn_parts.withColumn("turn_end", turn_end)
        .groupBy(*_BRANCH_COLUMNS)
        .agg(sort_array(collect_list(turn), asc=False).alias("turns"))
    )
    return conversations.select(
        *_BRANCH_COLUMNS,
        concat(lit(chat_template.START), array_join("turns.text", "")).alias("text"),
        array_compact("turns.span").alias("loss_spans"),
    )
