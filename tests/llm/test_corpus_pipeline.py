import random
from collections import Counter

import corpus_pipeline
from millrace.llm.tables import SCHEMAS, store
from millrace.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
    split_words,
)
from tests.support.compare import collect_dicts

CONFLICTING_COLUMNS = ["kept", "n_words", "spans", "size", "start", "row"]


def write_tables(spark, tables_dir, **tables):
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(tables_dir), name)
        )
    return str(tables_dir)


def test_every_stage_transforms_input_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [generate_text(rng, 200) for _ in range(80)]
    passage = generate_text(rng, 60)
    clean_texts[0], clean_texts[1] = f"{clean_texts[0]} {passage}", generate_text(
        rng, 20_000
    )
    duplicate_texts = {
        80: clean_texts[2],
        81: replace_random_words(rng, clean_texts[3], 2),
        82: f"{passage} {generate_text(rng, 200)}",
    }
    low_quality_texts = {
        doc_id: generate_text(rng, 100).replace(" ", "### ") for doc_id in range(90, 95)
    }
    texts = dict(enumerate(clean_texts)) | duplicate_texts | low_quality_texts
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text))
        for doc_id, text in texts.items()
    ]
    tables_dir = write_tables(
        spark,
        tmp_path,
        labels=[(doc_id, int(doc_id < 90), 0) for doc_id in texts if doc_id % 2 == 0],
    )
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=100)
    ]
    edge_case_rows += [edge_case_rows[3], (None, "no id", None, None, None)]

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = store(
            stage(
                spark,
                table(
                    spark,
                    [*rows, *edge_case_rows],
                    SCHEMAS["documents"],
                    CONFLICTING_COLUMNS,
                ),
                tables_dir,
            )
        )
        results[name] = [
            row for row in collect_dicts(result_df) if row["doc_id"] in texts
        ]
        rows = [tuple(row.values()) for row in results[name]]
        if name != "packing":
            assert tuple(result_df.columns) == corpus_pipeline.COLUMNS
            assert all(row["n_chars"] == len(row["text"]) for row in results[name])

    assert {
        row["doc_id"] for row in results["quality_rules"]
    } == texts.keys() - low_quality_texts.keys()
    assert {row["doc_id"] for row in results["near_dedup"]} == {*range(80), 82}
    deduplicated_texts = {
        row["doc_id"]: row["text"] for row in results["substring_dedup"]
    }
    assert deduplicated_texts == dict(enumerate(clean_texts)) | {
        82: duplicate_texts[82].removeprefix(f"{passage} ")
    }
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in results[name])
        for name in ("substring_dedup", "mixing")
    )
    assert 1.45 < words_after / words_before < 1.55
    first_piece_counts = Counter(
        row["doc_id"] for row in results["packing"] if row["start"] == 0
    )
    assert first_piece_counts == Counter(row["doc_id"] for row in results["mixing"])


def test_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    )
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
