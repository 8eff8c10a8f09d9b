import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.isolation_forest import IsolationForest
from millrace.llm.quality import (
    fit_quality_model,
    classify_documents,
    classify_texts,
    add_quality_statistics,
)
from millrace.llm.rule_statistics import count_statistics
from millrace.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    create_dirty_documents,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a ", "a b a ", "\n", "\r", " ", "é#", "😀", "\xa0"])
        ).map("".join),
        min_size=1,
    )
)
def test_statistics_match_brute_force(texts):
    counts = count_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_anomaly_score_increases_with_distance_from_mean():
    forest = IsolationForest.fit(
        np.random.default_rng(0).standard_normal((1000, 2)),
        trees=50,
        tree_points=128,
        seed=0,
    )
    scores = forest.anomaly_scores(
        np.array([[0.0, 0.0], [2.0, 0.0], [5.0, 0.0], [50.0, 0.0]])
    )
    assert scores[0] < 0.5 and (np.diff(scores) > 0).all() and scores[-1] < 1


def test_rejects_unlabelled_noise_types_and_classifies_edge_cases(spark):
    rng = random.Random(7)
    clean_texts = [generate_text(rng, rng.randint(20, 400)) for _ in range(300)] + [
        generate_text(rng, 30_000)
    ]
    symbol_noise = [generate_text(rng, 100).replace(" ", "### ") for _ in range(20)]
    unlabelled_noise = [
        " ".join(rng.randbytes(20).hex() + "/=;" for _ in range(80)) for _ in range(5)
    ]
    texts = dict(
        enumerate([*clean_texts, *symbol_noise, *unlabelled_noise, *EDGE_CASE_TEXTS])
    )
    labels = [
        *((doc_id, 1) for doc_id in range(150)),
        *((doc_id, 0) for doc_id in range(301, 311)),
        (1, 0),
        (2, None),
        (None, 0),
    ]
    stats_df = add_quality_statistics(
        create_dirty_documents(spark, texts, ["kept", "N_WORDS", "good"])
    )
    model = fit_quality_model(stats_df, table(spark, labels, LABELS_SCHEMA))
    predictions = collect_tuples(
        classify_documents(stats_df, model).select("text", "kept")
    )
    assert_rows_equal(
        classify_texts(stats_df, model).select("text", "kept"), predictions
    )
    assert len(predictions) == len(texts) + 11
    assert all(is_kept == (text in clean_texts) for text, is_kept in predictions)


def test_applies_only_base_rules_without_labels(spark):
    unique_words = [f"w{index}" for index in range(50)]
    words_by_id = {
        1: unique_words[:9],
        2: unique_words[:10],
        3: unique_words[:45] + unique_words[:5],
        4: unique_words[:44] + unique_words[:5],
    }
    stats_df = add_quality_statistics(
        documents(
            spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
        )
    )
    model = fit_quality_model(stats_df.limit(0), table(spark, [], LABELS_SCHEMA))
    assert dict(
        collect_tuples(classify_documents(stats_df, model).select("doc_id", "kept"))
    ) == {
        1: False,
        2: True,
        3: True,
        4: False,
    }
    assert (
        classify_documents(add_quality_statistics(documents(spark, {})), model).count()
        == 0
    )


def test_quality_verdicts_query_matches_exact_counts_and_labels(spark, scales_dir):
    tables_dir = os.path.join(scales_dir, "sf0.01")
    result_df = queries.quality_verdicts(spark, tables_dir)
    counts = {
        doc_id: brute_force(text)
        for doc_id, text in collect_tuples(
            read_table(spark, tables_dir, "documents").select("doc_id", "text")
        )
    }
    expected = [
        (doc_id, *row, row[0] < 10 or 100 * row[4] > 20 * row[0])
        for doc_id, row in counts.items()
    ]
    assert_rows_equal(
        result_df.select("doc_id", *BASE_COUNT_COLUMNS, "base_failed"), expected
    )
    predictions_and_labels = collect_tuples(
        result_df.filter("NOT base_failed")
        .join(read_table(spark, tables_dir, "labels"), "doc_id")
        .select("kept", "quality")
    )
    assert (
        np.mean(
            [is_kept == bool(quality) for is_kept, quality in predictions_and_labels]
        )
        > 0.99
    )
