"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï\N{NO-BREAK SPACE}cödé 😀 words\x00 too",
    "a " * 700,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, including a few high-frequency ones."""
    syllables = "ka lo mi ru ta ne sho vi pé du an er".split()
    words = [
        (
            rng.choice(syllables[:4])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str,
    conflicting_columns: Iterable[str] = (),
) -> DataFrame:
    """Create a three-partition DataFrame with dummy columns whose names may collide with an operator's own."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns({name: lit("clash") for name in conflicting_columns})
    )


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    conflicting_columns: Iterable[str] = (),
) -> DataFrame:
    return table(
        spark, texts.items(), "doc_id bigint, text string", conflicting_columns
    )


def create_dirty_documents(
    spark: SparkSession,
    texts: Mapping[int, str | None],
    conflicting_columns: Iterable[str],
) -> DataFrame:
    """Create a documents DataFrame with some duplicate rows and one extra row with a null id."""
    rows = list(texts.items())
    return table(
        spark,
        [*rows, *rows[:10], (None, rows[0][1])],
        "doc_id bigint, text string",
        conflicting_columns,
    )


def generate_overlapping_texts(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages, in-document repeats, a very long text and edge cases."""
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(30, 300)) for _ in range(25)]
    passage = generate_text(rng, 90)
    texts = [
        *originals,
        *originals[:4],
        *EDGE_CASE_TEXTS,
        "a " * 650,
        "é" * 500,
        generate_text(rng, 30_000) + " " + originals[5],
    ]
    texts += [
        replace_random_words(rng, rng.choice(originals), rng.randint(1, 3))
        for _ in range(20)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(70))} {passage[rng.randrange(40) :]} {generate_text(rng, 60)}"
        for _ in range(40)
    ]
    repeated_text = generate_text(rng, 80)
    texts += [
        f"{repeated_text} and {repeated_text}",
        originals[6].replace(" ", " \t"),
        originals[7][:399],
        originals[7][399:],
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
