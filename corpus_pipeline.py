"""From raw documents to packed training sequences: filter, de-duplicate twice, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last return the columns of ``documents`` and drop any others. ``lang``, ``source`` and ``n_chars``
may be null, input texts are read without truncation, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from millrace.llm import near_dedup, quality, substring_dedup
from millrace.llm.id_filter import IdBloomFilter
from millrace.llm.queries import standard_mix, standard_packing
from millrace.llm.tables import deduplicate_by_id, read_table, store
from millrace.llm.texts import WORD_PATTERN
from millrace.session import build_session
from millrace.sinks.files import write_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Drops null and empty texts; does not deduplicate."""
    docs = docs.select(*COLUMNS)
    model = quality.fit_quality_model(
        quality.add_quality_statistics(docs), read_table(spark, sf_dir, "labels")
    )
    return quality.classify_texts(docs, model).filter("kept").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate group. Keeps texts with no words; drops null ids."""
    docs = deduplicate_by_id(docs.select(*COLUMNS))
    return IdBloomFilter(
        near_dedup.near_duplicate_groups(docs).filter("NOT kept"), "doc_id"
    ).without(docs)


def trim_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents that lose every word.

    Null texts become empty strings, rows are deduplicated by id, and rows with a null id are dropped.
    """
    trimmed_df = substring_dedup.remove_repeated_passages(docs.select(*COLUMNS))
    return _recompute_n_chars(
        trimmed_df.filter((size("spans") == 0) | col("text").rlike(WORD_PATTERN))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into the data mix.

    Texts with no words are never sampled, input rows are deduplicated by id, and null ids are dropped.
    """
    return _recompute_n_chars(standard_mix(docs.select(*COLUMNS)).corpus())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of up to 1,024 tokens; null text counts as empty."""
    return standard_packing(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", trim_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    write_parquet(run(build_session(), options.tables), options.output)
