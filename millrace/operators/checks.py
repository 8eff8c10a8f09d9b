"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from millrace.operators.rows import union_all
from millrace.scratch import materialize

DEFAULT_ERROR_THRESHOLD = 100
TEST_TYPES = ("not_null", "unique", "accepted_values", "relationships")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    null_cols = array(*[when(col(name).isNull(), name) for name in columns])
    return df.withColumn("column_name", explode(null_cols)).dropna(subset="column_name")


def check_unique(df: DataFrame, column: str, content: Sequence[str] = ()) -> DataFrame:
    """Return duplicated non-null values with their ``occurrences``.

    If ``content`` columns are given, ``versions`` counts their distinct combinations, which
    distinguishes exact duplicates (one version) from conflicting records.
    """
    non_null = df.filter(col(column).isNotNull())
    counts = non_null.groupBy(column, *content).agg(count("*").alias("occurrences"))
    if content:
        counts = counts.groupBy(column).agg(
            F.sum("occurrences").alias("occurrences"), count("*").alias("versions")
        )
    return counts.filter(col("occurrences") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[Any]
) -> DataFrame:
    """Return non-null values that are not in ``values``, with their ``occurrences``."""
    violations = df.filter(col(column).isNotNull() & ~col(column).isin(list(values)))
    return violations.groupBy(column).agg(count("*").alias("occurrences"))


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key``.

    Only the child's distinct keys are joined to the parent. Orphan keys are usually few, so once they
    are materialized Spark knows their size and can broadcast them instead of shuffling the child.
    """
    child_keys = (
        child.filter(col(foreign_key).isNotNull()).select(foreign_key).distinct()
    )
    orphan_keys = materialize(
        child_keys.join(
            parent.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
        )
    )
    return child.join(orphan_keys, foreign_key, "left_semi").select(*child.columns)


def check_error_threshold(runs: DataFrame) -> DataFrame:
    """Add ``threshold``, ``alert`` and ``must_fail`` to per-run error counts.

    ``alert`` is true when ``errors`` exceeds ``error_threshold``. With ``fail_on_error``, any error
    fails the run, regardless of the threshold.
    """
    threshold = coalesce("error_threshold", lit(DEFAULT_ERROR_THRESHOLD))
    return runs.withColumns(
        {
            "threshold": threshold,
            "alert": col("errors") > threshold,
            "must_fail": col("fail_on_error").eqNullSafe(True) & (col("errors") > 0),
        }
    )


@dataclass(frozen=True)
class Check:
    """A data quality check definition.

    ``values`` configures ``accepted_values``. ``to`` and ``field`` name the parent table and key
    for ``relationships``.
    """

    table: str
    column: str
    test: str
    values: Sequence[Any] = ()
    to: str | None = None
    field: str | None = None

    def __post_init__(self) -> None:
        if self.test not in TEST_TYPES:
            raise ValueError(
                f"Unknown test {self.test!r}; choose from {', '.join(TEST_TYPES)}"
            )
        if self.test == "relationships" and not (self.to and self.field):
            raise ValueError(
                "A relationships test needs the parent table (to) and its key (field)"
            )


def parse_checks(config: Mapping[str, Mapping[str, Sequence[Any]]]) -> list[Check]:
    """Parse ``{table: {column: [test, ...]}}``, where a test is a name or ``{name: options}``."""
    return [
        Check(table, column, name, **options)
        for table, columns in config.items()
        for column, tests in columns.items()
        for test in tests
        for name, options in ({test: {}} if isinstance(test, str) else test).items()
    ]


def run_checks(
    read_table: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run checks on the tables loaded by ``read_table`` and return one row per check.

    ``failures`` counts rows for ``not_null`` and ``relationships`` and distinct values for the
    other checks. All not-null checks on a table share one scan.
    """
    if not checks:
        raise ValueError("There are no tests to run")
    results = []
    for table in dict.fromkeys(check.table for check in checks):
        df = read_table(table)
        null_counts = []
        for check in (check for check in checks if check.table == table):
            if check.test == "not_null":
                null_counts.append(
                    _build_result_struct(check, count_if(col(check.column).isNull()))
                )
            else:
                violations = _find_violations(check, df, read_table)
                results.append(
                    violations.agg(array(_build_result_struct(check, count("*"))))
                )
        if null_counts:
            results.append(df.agg(array(*null_counts)))
    flattened = union_all(results).toDF("results").select(inline("results"))
    return flattened.withColumn("passed", col("failures") == 0)


def _find_violations(
    check: Check, df: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    if check.test == "unique":
        return check_unique(df, check.column)
    if check.test == "accepted_values":
        return check_accepted_values(df, check.column, check.values)
    return check_relationships(df, check.column, read_table(check.to), check.field)


def _build_result_struct(check: Check, failures: Column) -> Column:
    return struct(
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
        lit(check.test).alias("test"),
        failures.alias("failures"),
    )
