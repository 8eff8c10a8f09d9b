import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from millrace.llm.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_overlapping_texts,
    create_dirty_documents,
)
from tests.support.compare import assert_rows_equal, collect_tuples


def brute_force_dedup(texts, length):
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hash_counts = Counter(
        hash(text[start : start + length])
        for text in encoded_texts.values()
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in encoded_texts.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 2**24), max_size=20)
)
def test_suffix_array_is_sorted_lexicographically(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 2**19), (400, 3000)], ids=["one shard", "hot anchors"]
)
def test_matches_brute_force(spark, length, shard_bytes):
    texts = generate_overlapping_texts(seed=1)
    docs_df = create_dirty_documents(spark, texts, ["spans", "kept", "start"])
    assert_rows_equal(
        remove_repeated_bytes(docs_df, length, shard_bytes),
        brute_force_dedup(texts, length),
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    long_text = random.Random(0).randbytes(200).hex()
    short_text = random.Random(1).randbytes(200).hex()[:399]
    texts = {
        1: f"<{long_text}>",
        2: f"[{long_text}]",
        3: f"<{short_text}>",
        4: f"[{short_text}]",
        5: f"<{short_text[:200]}",
        6: f"{short_text[200:]}>",
    }
    actual = dict(
        collect_tuples(
            remove_repeated_bytes(documents(spark, texts)).select("doc_id", "kept")
        )
    )
    assert actual == {1: b"<>", 2: b"[]"} | {
        doc_id: texts[doc_id].encode() for doc_id in (3, 4, 5, 6)
    }


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, {})).count() == 0


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    texts = dict(
        collect_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_dedup(texts, 400)
    ]
    assert_rows_equal(queries.repeated_bytes(spark, small_dir), expected)
