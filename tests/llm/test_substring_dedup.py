import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.suffix_automaton import SuffixAutomaton
from millrace.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_overlapping_texts,
    generate_text,
    create_dirty_documents,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def brute_force_dedup(texts, min_words=50):
    seen_ngrams = set()
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(min_words)
        }
        seen_ngrams.update(ngrams)
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def to_passage_arrays(texts, doc_ids):
    return (
        np.array(list("".join(texts).encode()), np.int64),
        lengths_to_offsets(list(map(len, texts))),
        np.array(doc_ids),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=1, max_size=15), min_size=1, max_size=4),
    st.text("abc", max_size=20),
    st.integers(0, 4),
)
def test_matching_statistics_consider_only_lower_doc_ids(
    reference_texts, query_text, query_doc_id
):
    automaton = SuffixAutomaton.build(
        *to_passage_arrays(reference_texts, range(len(reference_texts)))
    )
    expected = [
        max(
            [
                0,
                *(
                    end - start
                    for start in range(end)
                    if any(
                        query_text[start:end] in text
                        for text in reference_texts[:query_doc_id]
                    )
                ),
            ]
        )
        for end in range(1, len(query_text) + 1)
    ]
    assert (
        automaton.matching_statistics(
            *to_passage_arrays([query_text], [query_doc_id])
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "shard_words, broadcast_words",
    [(3000, 2**19), (500, 0)],
    ids=["broadcast", "in place, with hot anchors"],
)
def test_matches_brute_force(spark, shard_words, broadcast_words):
    texts = generate_overlapping_texts(seed=2)
    docs_df = create_dirty_documents(spark, texts, ["spans", "N_WORDS", "start", "row"])
    result_df = remove_repeated_passages(docs_df, 50, shard_words, broadcast_words)
    assert result_df.columns == ["doc_id", "start", "row", "n_words", "spans", "text"]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            sum(span["end"] - span["start"] for span in row["spans"]),
            split_words(row["text"]),
        )
        for row in collect_dicts(result_df)
    ]
    assert_rows_equal(actual, brute_force_dedup(texts))


@pytest.mark.parametrize(
    "shard_words, broadcast_words",
    [(3000, 2**19), (105, 0)],
    ids=["broadcast", "in place, with hot anchors"],
)
def test_removes_quoted_passage_from_every_repeated_paragraph(
    spark, shard_words, broadcast_words
):
    rng, texts = random.Random(14), []
    for n_words, n_repeats in [(60, 2), (200, 2), (50, 3), (53, 4)] * 3:
        passage = generate_text(rng, n_words)
        # Paragraphs that differ only far from the passage yield identical segments only for the longer anchors.
        quote = f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}"
        paragraphs = [
            f"{generate_text(rng, 34)} {quote} {generate_text(rng, 34)}"
            for _ in range(n_repeats - 1)
        ]
        texts += [passage, " ".join(paragraphs * n_repeats)]
    texts = dict(enumerate(texts))
    rows = collect_dicts(
        remove_repeated_passages(
            documents(spark, texts), 50, shard_words, broadcast_words
        )
    )
    expected = {
        doc_id: remaining_words
        for doc_id, _, _, remaining_words in brute_force_dedup(texts)
    }
    assert len(split_words(texts[1])) - len(expected[1]) == 120
    assert {row["doc_id"]: split_words(row["text"]) for row in rows} == expected


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    texts = {
        1: "a b c x a b c",
        2: "Title\n\na  b\tc\nend  here",
        3: "a b",
        4: "c",
        5: "so a b c ",
        6: None,
    }
    actual = dict(
        collect_tuples(
            remove_repeated_passages(documents(spark, texts), min_words=3).select(
                "doc_id", "text"
            )
        )
    )
    assert actual == {
        1: texts[1],
        2: "Title\n\nend  here",
        3: "a b",
        4: "c",
        5: "so ",
        6: "",
    }


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, {})).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    texts = dict(
        collect_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *id_and_counts, remaining_words in brute_force_dedup(texts)
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)
