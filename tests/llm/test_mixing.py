import heapq
import random
from collections import Counter

import pytest

from millrace.llm import queries
from millrace.llm.mixing import cycled_weights, mix_sources, named_weights
from millrace.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, split_words
from tests.support.compare import collect_dicts, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"


def compute_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_standard_mix(result_df, rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    results_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    assert len(results_by_id) == len(rows)
    for doc_id, text, source in rows:
        row = results_by_id[doc_id]
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        sampled_sizes[source] += row["taken"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01, abs=1)
    return results_by_id


def test_source_mix_query_meets_targets_without_python_udfs(spark, small_dir):
    result_df = queries.source_mix(spark, small_dir)
    assert_standard_mix(
        result_df,
        collect_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text", "source")
        ),
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(spark, many_tasks):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(200)),
    ]
    rows = [
        (doc_id, text, rng.choice(["hot"] * 4 + ["Z", "é", "", None, "😀"]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(900, " ", "wordless"), (901, "three small words", "tiny")]
    docs_df = table(
        spark,
        [*rows, *rows[:20], (None, "no id", "hot")],
        SCHEMA,
        ["size", "target", "row", "epoch"],
    )
    results_by_id = assert_standard_mix(queries.standard_mix(docs_df).taken(), rows)

    corpus_df = queries.standard_mix(docs_df.coalesce(1)).corpus()
    word_counts = Counter()
    assert corpus_df.columns == docs_df.columns
    for doc_id, text in collect_tuples(corpus_df.select("doc_id", "text")):
        assert next(row[1] for row in rows if row[0] == doc_id).startswith(text)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == Counter(
        {doc_id: row["taken"] for doc_id, row in results_by_id.items()}
    )


def test_shard_quotas_follow_highest_quotient_apportionment(spark):
    weights = {"a": 53, "b": 24, "c": 23}
    docs_df = table(
        spark,
        [
            (doc_id, "word " * 1000, source)
            for doc_id, source in enumerate([*weights, "unwanted"])
        ],
        SCHEMA,
    )
    mix = mix_sources(
        docs_df,
        named_weights(weights),
        budget_share=0.25,
        block_words=50,
        shard_blocks=7,
    )
    priorities = [
        (-weight / divisor, source)
        for source, weight in weights.items()
        for divisor in range(1, 41, 2)
    ]
    expected = Counter(
        (block_index // 7, source)
        for block_index, (_, source) in enumerate(heapq.nsmallest(20, priorities))
    )
    assert [expected[0, source] for source in weights] == [3, 2, 2]
    assert {
        (shard, source): quota for shard, source, quota in collect_tuples(mix.quotas())
    } == expected


def test_empty_input(spark):
    mix = mix_sources(table(spark, [], SCHEMA), cycled_weights([1]))
    assert mix.taken().count() == mix.corpus().count() == 0
