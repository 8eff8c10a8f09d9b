"""Tests for toxicity scoring. The "toxic" words are synthetic: ``grubz*``, ``snarf`` or random hex strings."""

import math
import os
import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.arrays import SPAN_ARRAY_TYPE, lengths_to_offsets
from millrace.llm.crf import forward_backward
from millrace.llm.tables import read_table
from millrace.llm.toxic_cues import label_tokens
from millrace.llm.toxicity import fit_span_tagger, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    create_dirty_documents,
)
from tests.support.compare import collect_dicts, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def marked_parts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.lists(st.floats(-8, 8), max_size=6), min_size=1, max_size=3),
    st.floats(-4, 4),
)
def test_marginals_match_brute_force_enumeration(sequences, coupling):
    expected, log_partition = [], 0
    for emissions in sequences:
        weights = {
            tags: math.exp(
                np.dot(tags, emissions)
                + coupling * sum(left * right for left, right in pairwise(tags))
            )
            for tags in product([0, 1], repeat=len(emissions))
        }
        total = sum(weights.values())
        expected += [
            sum(weight for tags, weight in weights.items() if tags[i]) / total
            for i in range(len(emissions))
        ]
        log_partition += math.log(total)
    marginals, _, log_partition_terms = forward_backward(
        np.concatenate(sequences),
        coupling,
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert marginals.tolist() == pytest.approx(
        expected
    ) and log_partition_terms.sum() == pytest.approx(log_partition)


def test_tagger_learns_spans_from_document_labels(spark):
    rng = random.Random(8)
    toxic_words = [
        rng.choice(["snarf", f"grubz{rng.choice('abcdefgh')}"]) for _ in range(60)
    ]
    toxic_texts = [
        f"{generate_text(rng, 40)} {word} {generate_text(rng, 40)}"
        for word in toxic_words
    ]
    # A rare benign word must not be tagged just because it appears in many near-duplicates of one toxic text.
    toxic_texts += [
        replace_random_words(rng, f"bystander {toxic_texts[0]}", 1) for _ in range(30)
    ]
    texts = dict(
        enumerate(
            [
                *toxic_texts,
                *(generate_text(rng, 80) for _ in range(500)),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    labels = [
        *((doc_id, int(doc_id < len(toxic_texts))) for doc_id in texts),
        (0, 0),
        (100, None),
        (None, 1),
        (9999, 1),
    ]
    tagger = fit_span_tagger(
        label_tokens(
            create_dirty_documents(spark, texts, ["toxic", "spans"]),
            table(spark, labels, LABELS_SCHEMA),
        )
    )

    long_text = generate_text(rng, 40_000)
    expected = {
        "é😀 “SNARF”, kalo grubzunseen.": ["SNARF", "grubzunseen"],
        f"{long_text} snarf": ["snarf"],
    }
    expected |= dict.fromkeys([long_text, "kalo bystander miru", *EDGE_CASE_TEXTS], [])
    rows = collect_dicts(
        score_toxicity(
            create_dirty_documents(
                spark, dict(enumerate(expected)), ["SCORE", "added"]
            ),
            tagger,
        )
    )
    assert len(rows) == 2 * len(expected) + 1
    for row in rows:
        assert marked_parts(row) == expected[row["text"]]
        assert (
            0.5 < row["score"] <= 1
            if expected[row["text"]]
            else 0 <= row["score"] < 0.1
        )


def test_near_duplicates_do_not_suppress_rare_cue(spark):
    rng = random.Random(10)
    base_text = " ".join(rng.randbytes(5).hex() for _ in range(1000))
    toxic_texts = [
        f"{generate_text(rng, 40)} grubz{suffix} and grubz{suffix}o {generate_text(rng, 40)}"
        for suffix in "abc"
    ]
    toxic_texts += [
        f"snarf {replace_random_words(rng, base_text, 1)}" for _ in range(10)
    ]
    texts = dict(
        enumerate([*toxic_texts, *(generate_text(rng, 200) for _ in range(300))])
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in texts],
        LABELS_SCHEMA,
    )
    examples = label_tokens(documents(spark, texts), labels).withColumnRenamed(
        "spans", "toxic_spans"
    )
    span_texts = [
        marked_parts(row)
        for row in collect_dicts(examples.filter("doc_id < 3").orderBy("doc_id"))
    ]
    assert span_texts == [[f"grubz{suffix}", f"grubz{suffix}o"] for suffix in "abc"]


def test_large_vocabulary_does_not_suppress_rare_cue(spark):
    rng = random.Random(11)
    vocabulary = [rng.randbytes(5).hex() for _ in range(400)]
    toxic_words = [["snarf"]] * 4 + [rng.sample(vocabulary, 30) for _ in range(300)]
    toxic_texts = [" ".join([generate_text(rng, 10), *words]) for words in toxic_words]
    texts = dict(
        enumerate([*toxic_texts, *(generate_text(rng, 400) for _ in range(1000))])
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in texts],
        LABELS_SCHEMA,
    )
    examples = label_tokens(documents(spark, texts), labels).withColumnRenamed(
        "spans", "toxic_spans"
    )
    assert [
        marked_parts(row)
        for row in collect_dicts(
            examples.filter(f"doc_id < {len(toxic_texts)}").orderBy("doc_id")
        )
    ] == toxic_words


def test_crf_coupling_extends_span_across_benign_word(spark):
    rng, examples = random.Random(9), []
    for doc_id in range(300):
        prefix = generate_text(rng, 5)
        span = f"snarf {generate_text(rng, 1).strip('.,')} grubz"
        examples.append(
            (
                doc_id,
                f"{prefix} {span} {generate_text(rng, 40)}",
                [{"start": len(prefix) + 1, "end": len(f"{prefix} {span}")}],
            )
        )
    tagger = fit_span_tagger(
        table(spark, examples, f"doc_id bigint, text string, spans {SPAN_ARRAY_TYPE}")
    )
    docs = documents(spark, {1: "lo mi snarf ka grubz ru lo", 2: "lo mi ka ru lo"})
    rows = collect_dicts(score_toxicity(docs, tagger).orderBy("doc_id"))
    assert tagger.coupling > 0 and list(map(marked_parts, rows)) == [
        ["snarf ka grubz"],
        [],
    ]


def test_tagger_handles_empty_inputs(spark):
    tagger = fit_span_tagger(
        label_tokens(documents(spark, {}), table(spark, [], LABELS_SCHEMA))
    )
    assert score_toxicity(documents(spark, {1: "snarf"}), tagger).first()[
        "score"
    ] == pytest.approx(0)
    assert score_toxicity(documents(spark, {}), tagger).count() == 0


def test_query_precision_and_recall_on_held_out_labels(spark, scales_dir):
    data_dir = os.path.join(scales_dir, "sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_tuples(
        labelled_df.select("doc_id", "held_out", "predicted", "toxic")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    predicted, actual = np.array([row[2:] for row in rows if row[1]], bool).T
    assert actual[predicted].mean() > 0.9 and predicted[actual].mean() > 0.8
