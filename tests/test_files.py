"""Tests for file sources. The corrupted files are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import substring_index, to_json
from millrace.sources import files
from millrace.sources.tasks import repartition_for_parallelism
from tests.support import plain
from tests.support.compare import assert_rows_equal, collect_tuples


def select_with_file_name(df, *columns):
    return df.select(substring_index("file", "/", -1), *columns)


def test_read_json_reports_malformed_files_alongside_valid_records(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    contents = {
        "deep/good": b'{"data":\n[1]}',
        "cut": b"[1",
        "latin": b'"\xe9"',
        "empty": b"",
        "_DONE": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        select_with_file_name(
            files.read_json(spark, str(tmp_path)), to_json("record"), "problem"
        ),
        [
            ("good", "1", None),
            ("cut", None, "not JSON"),
            ("latin", None, "undecodable bytes"),
            ("empty", None, "empty document"),
        ],
    )
    latin1_df = files.read_json(spark, str(tmp_path / "lat*"), "ISO-8859-1")
    assert collect_tuples(latin1_df.select(to_json("record"))) == [('"é"',)]


def test_read_json_lines_parses_each_line_as_separate_document(spark, tmp_path):
    (tmp_path / "day.jsonl").write_text('{"id": 1}\n\n[2, 3]\n{"id"\n')
    df = files.read_json_lines(spark, str(tmp_path)).select(
        to_json("record"), "problem"
    )
    assert_rows_equal(
        df, [('{"id":1}', None), ("2", None), ("3", None), (None, "not JSON")]
    )


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions, should_repartition in ((1, cores > 3), (cores, False)):
        path = str(tmp_path / f"parts_{num_partitions}")
        spark.range(1000, numPartitions=num_partitions).write.parquet(path)
        df = spark.read.parquet(path)
        assert (repartition_for_parallelism(df, path) is not df) == should_repartition
