import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.packing import balance_steps, pack_documents, pack_lengths
from millrace.llm.tables import read_table
from millrace.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support.compare import collect_dicts, collect_tuples

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000"
TEXT_PARTS = [
    *"a Zé😀 's 'll 12 ?! , .. <|endoftext|> 漢字 à".split(),
    *WHITESPACE_CHARS,
    "  ",
]


def vocabulary_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(vocabulary_file(request.param)).read_text("utf-8"), cache_words=30
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_PARTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 70), max_size=40),
    st.sampled_from([(32,), (8, 16, 32), (4, 32)]),
)
def test_packs_every_token_once_with_at_most_one_partial_window(lengths, tiers):
    windows = pack_lengths(lengths, tiers)
    packed_positions = [
        (piece.document, piece.start + offset)
        for window in windows
        for piece in window.pieces
        for offset in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, position)
        for doc_index, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(0 < window.used <= window.tier for window in windows)
    assert sum(window.gap > 0 for window in windows) <= 1


def test_short_documents_fill_larger_windows_unsplit_or_stay_in_their_tier():
    windows = pack_lengths([27, 5, 4, 4], (8, 32))
    assert [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ] == [(32, [27, 5]), (8, [4, 4])]


def test_steps_group_windows_by_tier_and_attention_cost():
    steps = balance_steps(
        pack_lengths([32, 16, 16, 32, 16, 16, 8, 8, 8], (8, 32)), step_tokens=64
    )
    assert [[window.attention_cost for window in step] for step in steps] == [
        [1024, 1024],
        [512, 512],
        [64, 64, 64],
    ]


def assert_contiguous(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert (
            offsets == [piece["offset"] for piece in sequence]
            and total_length <= sequence[0]["tier"] <= 1024
        )
    return [
        sum(piece["length"] for piece in sequence) for sequence in sequences.values()
    ]


def test_edge_case_and_duplicate_rows_round_trip(spark):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(vocabulary_file())
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 20_000),
                *(generate_text(rng, 60) for _ in range(50)),
            ]
        )
    ) | {None: "no id"}
    rows = [*texts.items(), (5, texts[5]), (7, texts[7])]
    pieces = collect_dicts(
        pack_documents(
            table(spark, rows, "doc_id bigint, text string", ["start", "tier"]),
            vocabulary_file(),
        )
    )
    assert_contiguous(pieces)
    actual = [
        (row["doc_id"], *token)
        for row in pieces
        for token in enumerate(np.frombuffer(row["token_ids"], "<u4"), row["start"])
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*tokenizer.encode(text or "").ids, 0])
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input(spark):
    assert pack_documents(documents(spark, {}), vocabulary_file()).count() == 0


def test_packed_sequences_query_covers_every_token_with_little_padding(
    spark, small_dir
):
    tokenizer = Tokenizer.from_file(vocabulary_file())
    pieces = collect_dicts(queries.packed_sequences(spark, small_dir))
    for doc_id, text in collect_tuples(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for piece in sorted(
            (piece for piece in pieces if piece["doc_id"] == doc_id),
            key=lambda piece: piece["start"],
        ):
            checksum = zlib.crc32(token_ids[start : start + piece["length"]].tobytes())
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
                start,
                len(token_ids),
                checksum,
            )
            start += piece["length"]
        assert start == len(token_ids)
    lengths = assert_contiguous(pieces)
    assert sum(
        1024 - length for length in lengths if length.bit_count() > 1
    ) < 0.01 * sum(lengths)
