import pyarrow.compute as pc
from pyspark.sql.functions import lit

from millrace.llm.texts import add_text_columns
from tests.llm.corpus import documents


def test_add_text_columns_preserves_or_replaces_columns_with_any_name(spark):
    names = ["a.b", "back`tick", "twice", "twice"]
    docs = documents(spark, {1: "four"}).select(
        "*", *[lit("extra").alias(name) for name in (*names, "SIZE")]
    )
    result_df = add_text_columns(
        docs, "text", lambda texts: [pc.utf8_length(texts)], "size int"
    )
    assert result_df.columns == ["doc_id", "text", *names, "size"]
    assert tuple(result_df.first()) == (
        1,
        "four",
        "extra",
        "extra",
        "extra",
        "extra",
        4,
    )
