"""Predefined queries that each apply one operator, with production settings, to a full corpus table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from millrace.llm import (
    html_extraction,
    mixing,
    near_dedup,
    neighbors,
    packing,
    quality,
    substring_dedup,
    suffix_dedup,
    toxic_cues,
    toxicity,
)
from millrace.llm.tables import read_table, store
from millrace.llm.texts import WHITESPACE_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each embedding whose ``vec_id`` is a multiple of 20."""
    return neighbors.nearest_neighbors(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % 20 == 0, k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix selects from each document."""
    mix_plan = standard_mix(read_table(spark, data_dir, "documents"))
    return mix_plan.taken().select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the rule and isolation forest filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    doc_stats = store(quality.add_quality_statistics(docs).drop("text"))
    classified = quality.classify_documents(
        doc_stats,
        quality.fit_quality_model(doc_stats, read_table(spark, data_dir, "labels")),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    examples = toxic_cues.label_tokens(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_span_tagger(examples))
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "toxic_spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 1,024 tokens."""
    return standard_packing(read_table(spark, data_dir, "documents")).drop("token_ids")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes and summarize the result for each document."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return near_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words found in an earlier document and summarize the result per document."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with source weights cycling through 5, 2, 1, a budget of 150% of the corpus and at most 2 epochs."""
    return mixing.mix_sources(
        docs, mixing.cycled_weights((5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and checksum each chunk's token IDs. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    chunks = packing.pack_documents(docs, os.path.join(resolved_dir, TOKENIZER_FILE))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(*chunks.columns[:3], checksum, *chunks.columns[3:])


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
