"""Query log entries: filter by label and time range, tail, and search for a phrase with context."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from millrace.functions.log_text import contains_phrase
from millrace.functions.times import HOUR, timestamp_literal, floor_to_step
from millrace.operators.ordering import with_neighbors
from millrace.operators.rows import get_top_n_per_group
from millrace.scratch import materialize

PANEL_LINES = 1000
TAIL_LINES = 100

OPERATORS = ("=", "!=", "=~", "!~")
SOURCE_LABELS = ("host", "job", "service")
ENTRY_ORDER = ("event_time", "entry_id")


@dataclass(frozen=True)
class Matcher:
    """A predicate on one label: equality (``=``), a fully anchored regex (``=~``), or their negations.

    A null label matches only the negated operators.
    """

    label: str
    operator: str
    value: str

    def __post_init__(self) -> None:
        if self.operator not in OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; choose from {OPERATORS}"
            )

    def condition(self) -> Column:
        label = col(self.label)
        if "~" not in self.operator:
            is_match = label == self.value
        elif re.fullmatch(r"[\w|]*", self.value):
            # Use IN for literal alternatives: unlike a regex, it can be pushed down to Parquet.
            is_match = label.isin(self.value.split("|"))
        else:
            is_match = label.rlike(rf"\A(?:{self.value})\z")
        return label.isNull() | ~is_match if self.operator.startswith("!") else is_match


APPLICATION_MATCHER = Matcher("job", "=", "app")
ERROR_MATCHER = Matcher("level", "=", "error")
ERROR_OR_WARNING_MATCHER = Matcher("level", "=~", "error|warning")


@dataclass(frozen=True)
class TimeRange:
    """The interval from ``end - length`` (exclusive) to ``end`` (inclusive)."""

    end: datetime
    length: timedelta = HOUR

    def contains(self, timestamp: Column) -> Column:
        return (timestamp > timestamp_literal(self.end - self.length)) & (
            timestamp <= timestamp_literal(self.end)
        )


def matches_all(matchers: Sequence[Matcher]) -> Column:
    """Combine the matchers into a single predicate with AND."""
    return reduce(and_, [matcher.condition() for matcher in matchers], lit(True))


def select_logs(
    entries: DataFrame,
    matchers: Sequence[Matcher] = (),
    during: TimeRange | None = None,
) -> DataFrame:
    """Return the entries that satisfy all matchers and fall within the optional time range."""
    selected = entries.filter(matches_all(matchers))
    return (
        selected
        if during is None
        else selected.filter(during.contains(col("event_time")))
    )


def filter_by_services(
    entries: DataFrame, services: Sequence[str] | None = None
) -> DataFrame:
    """Keep entries from the given services, or by default all entries with a non-null service."""
    service = col("service")
    return entries.filter(
        service.isNotNull() if services is None else service.isin(list(services))
    )


def get_latest_logs(
    entries: DataFrame,
    panels: Mapping[str, Sequence[Matcher]],
    limit: int = PANEL_LINES,
) -> DataFrame:
    """Return the latest lines per panel, with ``position`` 1 as the newest. All panels share a scan."""
    conditions = {name: matches_all(matchers) for name, matchers in panels.items()}
    matching_panels = array(
        *[when(condition, name) for name, condition in conditions.items()]
    )
    lines = (
        entries.filter(reduce(or_, conditions.values()))
        .select(explode(matching_panels).alias("panel"), *ENTRY_ORDER, "line")
        .dropna(subset="panel")
    )
    latest = _get_latest_per_group(lines, "panel", limit)
    return latest.select("panel", "position", "entry_id", "event_time", "line")


def tail_logs(
    entries: DataFrame, services: Sequence[str] | None = None, lines: int = TAIL_LINES
) -> DataFrame:
    """Return the latest lines per selected service across all hosts, with ``position`` 1 as the newest."""
    latest = _get_latest_per_group(
        filter_by_services(entries, services), "service", lines
    )
    return latest.select(
        "service", "position", "entry_id", "event_time", "host", "line"
    )


def _get_latest_per_group(entries: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` entries per group, using hourly counts to prune older rows first."""
    hourly_counts = entries.groupBy(
        group_col, floor_to_step("event_time", HOUR).alias("hour")
    ).count()
    newer_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(desc("hour"))
    ) - col("count")
    required_hours = hourly_counts.withColumn("newer", newer_count).filter(
        col("newer") < limit
    )
    recent = entries.filter(
        col("event_time") >= required_hours.agg(F.min("hour")).scalar()
    )
    return get_top_n_per_group(
        recent, [group_col], [desc(name) for name in ENTRY_ORDER], limit
    )


def search_with_context(entries: DataFrame, phrase: str) -> DataFrame:
    """Return each entry containing the phrase, with the previous and next line from the same source.

    Matches are found first to limit the sort. It covers only the IDs and timestamps in hours with a
    match, plus the boundary entries of the source's adjacent non-empty hours, regardless of the gap.
    Line text is joined back afterwards, only for the matches and their neighbors.
    """
    source = struct(*SOURCE_LABELS).alias("source")
    hour = floor_to_step("event_time", HOUR).alias("hour")
    hits = materialize(
        entries.filter(contains_phrase(col("line"), phrase))
        .select(source, hour, "entry_id")
        .distinct()
    )
    entry_keys = entries.select(source, hour, *ENTRY_ORDER)
    candidates = (
        entry_keys.join(
            materialize(_find_context_hours(entry_keys, hits)), ["source", "hour"]
        )
        .filter("has_hit OR event_time IN (first_after_hit, last_before_hit)")
        .select("source", *ENTRY_ORDER)
        .distinct()
    )
    hit_context = with_neighbors(candidates, ["source"], ENTRY_ORDER, "entry_id").join(
        hits, "entry_id", "left_semi"
    )

    line_id_cols = {"line": "entry_id", "line_before": "before", "line_after": "after"}
    exploded_ids = posexplode(array(*line_id_cols.values())).alias("role", "wanted_id")
    lookup_keys = materialize(
        hit_context.select("entry_id", "source.host", "event_time", exploded_ids)
    )
    grouped_lines = (
        entries.select(col("entry_id").alias("wanted_id"), "line")
        .join(lookup_keys, "wanted_id")
        .groupBy("entry_id", "host", "event_time")
    )
    return grouped_lines.agg(
        *[
            F.max(when(col("role") == index, col("line"))).alias(name)
            for index, name in enumerate(line_id_cols)
        ]
    )


def _find_context_hours(entry_keys: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each source's hours with a match, plus adjacent non-empty hours and their boundary timestamps."""
    combined = entry_keys.select("source", "hour", "event_time").union(
        hits.select("source", "hour", lit(None))
    )
    hours = combined.groupBy("source", "hour").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        bool_or(col("event_time").isNull()).alias("has_hit"),
    )
    source_window = Window.partitionBy("source").orderBy("hour")
    bounds = {
        "first_after_hit": when(lag("has_hit").over(source_window), col("first")),
        "last_before_hit": when(lead("has_hit").over(source_window), col("last")),
    }
    return (
        hours.withColumns(bounds)
        .filter(col("has_hit") | coalesce(*bounds).isNotNull())
        .drop("first", "last")
    )
