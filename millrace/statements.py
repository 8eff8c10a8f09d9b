"""Run user-supplied, parameterized Spark SQL.

Pass a sequence for ``?`` or ``$1`` parameter markers, or a mapping for ``:name`` or ``$name``
markers. Spark binds parameters as values, so embedded quotes or SQL cannot cause SQL injection.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Parameters = Sequence[Any] | Mapping[str, Any] | None

# Also match quoted text and comments so that markers inside them are skipped. A colon directly
# after an identifier or another colon is part of a path or a cast, not a marker.
_PARAM_MARKER_OR_QUOTED_PATTERN = re.compile(
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
    r"|--[^\n]*|/\*.*?\*/|(?P<next>\?)|(?:\$|(?<![\w:`)\]]):(?=[^\W\d]))(?P<name>\w+)",
    re.DOTALL,
)


def sql_query(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> DataFrame:
    """Return the result of a SQL query without collecting it to the driver."""
    # Bind all parameters by name, because Spark 4.1 misorders five or more positional values.
    return spark.sql(
        *_rename_param_markers([statement], " :{} "),
        args=_to_named_parameters(parameters),
    )


def sql_first_row(
    spark: SparkSession, statement: str, parameters: Parameters = None
) -> DataFrame:
    """Return the first row of a query, if any. The limit lets ``ORDER BY`` avoid a full sort."""
    return sql_query(spark, statement, parameters).limit(1)


def bind_expressions(
    expressions: Sequence[str], parameters: Parameters
) -> tuple[list[Column], dict[str, Column]]:
    """Return the parsed SQL expressions and the literal columns a DataFrame needs for their parameters.

    Positional markers are numbered consecutively across all expressions.
    """
    literal_cols = {
        f"_bound_{name}": lit(value)
        for name, value in _to_named_parameters(parameters).items()
    }
    return [
        F.expr(expr) for expr in _rename_param_markers(expressions, " `_bound_{}` ")
    ], literal_cols


def _to_named_parameters(parameters: Parameters) -> dict[str, Any]:
    if isinstance(parameters, (str, bytes)):
        raise TypeError(
            "Parameters are a sequence or a mapping of values, not a single text"
        )
    if isinstance(parameters, Mapping):
        return dict(parameters)
    return {
        f"p{position}": value
        for position, value in enumerate(parameters or (), start=1)
    }


def _rename_param_markers(sql_texts: Sequence[str], template: str) -> list[str]:
    positions = count(1)

    def replace_marker(match: re.Match) -> str:
        name = str(next(positions)) if match["next"] else match["name"]
        return (
            match[0]
            if name is None
            else template.format(f"p{name}" if name.isdigit() else name)
        )

    return [
        _PARAM_MARKER_OR_QUOTED_PATTERN.sub(replace_marker, sql_text)
        for sql_text in sql_texts
    ]
