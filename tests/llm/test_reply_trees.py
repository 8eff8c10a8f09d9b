"""Tests for reply tree formatting. All conversations are synthetic."""

import math
import random
from itertools import batched, product

from pyspark.sql.functions import col

from millrace.llm import chat_template
from millrace.llm.reply_trees import format_reply_trees, link_turns
from tests.llm.corpus import table
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_conversations(formatted_df, *id_columns):
    turns_col = chat_template.parse_turns(col("text"))
    rows = collect_tuples(
        formatted_df.select(
            *id_columns,
            turns_col,
            chat_template.masked_text(col("text"), col("loss_spans")),
        )
    )
    return [
        (*ids, [tuple(turn.values()) for turn in turns], loss_text)
        for *ids, turns, loss_text in rows
    ]


def with_assistant_text(turns):
    return turns, "".join(text for role, text in turns if role == "assistant")


def test_top_branches_match_brute_force(spark, many_tasks):
    rng, rows, expected = random.Random(11), [], []
    for tree_id in range(12):
        paths = {}
        for message_id in rng.sample(range(1000), rng.randint(1, 60)):
            parent_id = rng.choice(list(paths)[-4:]) if paths else None
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    rng.choice(["user", "assistant"]),
                    f"text {message_id}",
                    float(rng.randint(0, 2)),
                )
            )
            paths[message_id] = [*paths.get(parent_id, []), rows[-1]]
        leaves = paths.keys() - {path[-1][2] for path in paths.values()}
        ranked_leaves = sorted(
            leaves,
            key=lambda leaf: (
                -sum(row[5] for row in paths[leaf]) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            ),
        )
        expected += [
            (
                tree_id,
                branch,
                leaf,
                *with_assistant_text([row[3:5] for row in paths[leaf]]),
            )
            for branch, leaf in enumerate(ranked_leaves[:3], start=1)
        ]
    formatted_df = format_reply_trees(
        table(spark, rows, MESSAGES_SCHEMA, ["above", "branch", "height"]), branches=3
    )
    assert_rows_equal(
        parse_formatted_conversations(formatted_df, "tree_id", "branch", "leaf_id"),
        expected,
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "é😀", 3.0),
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
        (2, 4, None, None, None, math.nan),
        (None, 1, None, "user", "no tree", 0.0),
    ]
    formatted_rows = collect_dicts(
        format_reply_trees(
            table(spark, rows, MESSAGES_SCHEMA), branches=5, learn_to_stop=True
        ).orderBy("tree_id")
    )
    assert [
        (row["score"], row["text"], row["loss_spans"]) for row in formatted_rows
    ] == [
        (1.5, "<s>[INST]orphan[/INST][REPLY]é😀</s>", [{"start": 29, "end": 35}]),
        (0.0, "<s>[ROLE][TEXT][/ROLE]", []),
    ]


def test_arbitrary_text_round_trips(spark):
    fragments = [
        *chat_template.MARKERS,
        "\\",
        "<",
        "[",
        "/s>",
        "\n",
        "$1",
        "<\\/s>",
        "",
    ]
    expected = {
        conv_id: [("user", text), ("assistant", text), (text, text), ("system", text)]
        for conv_id, text in enumerate(
            [*map("".join, product(fragments, repeat=2)), "long " * 100_000]
        )
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in expected.items()
        for turn, message in enumerate(turns)
    ]
    rows += [
        (-1, None, "user", "last"),
        (-1, 7, "user", "b"),
        (-1, 7, "user", "a"),
        (-1, 7, "user", "a"),
        (-1, -2, None, None),
    ]
    expected[-1] = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    formatted_df = format_reply_trees(
        link_turns(table(spark, rows, TURNS_SCHEMA, ["score", "parent_id"]))
    )
    assert_rows_equal(
        parse_formatted_conversations(formatted_df, "tree_id"),
        [(conv_id, *with_assistant_text(turns)) for conv_id, turns in expected.items()],
    )


def test_masked_text_extracts_spans_from_very_long_conversation(spark):
    rng = random.Random(12)
    text = "".join(rng.choices("ab é😀\n\r", k=2**21))
    boundaries = [
        0,
        0,
        1000,
        1024,
        1024,
        5000,
        *sorted(rng.choices(range(5000, len(text)), k=40_001)),
        len(text),
    ]
    spans = [{"start": start, "end": end} for start, end in batched(boundaries, 2)]
    df = table(
        spark, [(text, spans)], "text string, spans array<struct<start int, end int>>"
    )
    actual = df.select(chat_template.masked_text(col("text"), col("spans"))).first()[0]
    assert actual == "".join(text[start:end] for start, end in batched(boundaries, 2))


def test_empty_input(spark):
    assert format_reply_trees(link_turns(table(spark, [], TURNS_SCHEMA))).count() == 0
