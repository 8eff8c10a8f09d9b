"""Timestamp parsing and rounding. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    nullif,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The supported ISO 8601 formats. Spark's casts differ: they accept "2024-3-1" but reject "20240301".
_HH = "(?:[01][0-9]|2[0-3])"
_MM = "[0-5][0-9]"
_SS = _MM + r"(?:\.[0-9]++)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = f"{_HH}(?::{_MM}(?::{_SS})?|{_MM}(?:{_SS})?)?"
_OFFSET = f"Z|[+-]{_HH}(?::?{_MM})?"
_ISO_8601 = rf"\A(?!0000)({_DATE}|[0-9]{{8}})(?:[T ]({_CLOCK})({_OFFSET})?)?\z"
_ISO_8601_IN_FULL = rf"\A(?!0000)({_DATE}[T ]{_HH}:{_MM}:{_SS})(?:{_OFFSET})?\z"
_ISO_8601_CANONICAL = (
    r"\A.{10}T..:..:..(?:\.(?!0{6})[0-9]{6})?(?:Z|(?!-00:00)[+-]..:..)?\z"
)
_RFC_3339 = rf"\A(?!0000)({_DATE}T{_HH}:{_MM}:{_SS})(?:Z|[+-]{_HH}:{_MM})\z"


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ISO 8601 text as ``timestamp_ntz``; null if it is not a valid timestamp.

    Any UTC offset is discarded, not applied, and fractional seconds are truncated to microseconds.
    """
    date_part, time_part = (regexp_extract(text, _ISO_8601, group) for group in (1, 2))
    digits = rpad(translate(concat(date_part, time_part), "-:.", ""), 20, "0")
    formatted = regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)(.*)", "$1-$2-$3 $4:$5:$6.$7"
    )
    return coalesce(
        _extract_timestamp(text, _ISO_8601_IN_FULL),
        when(text.rlike(_ISO_8601), formatted.try_cast("timestamp_ntz")),
    )


def canonical_iso(text: Column, parsed: Column) -> Column:
    """Normalize ISO 8601 text to ``YYYY-MM-DDTHH:MM:SS[.ffffff][+/-HH:MM]``.

    ``parsed`` must be the result of :func:`parse_timestamp_ntz` for ``text``.
    """
    padded = regexp_replace(parsed.cast("string"), r"(?<=\.\d{1,6})\z", "00000").substr(
        1, 26
    )
    offset = regexp_extract(text, _ISO_8601, 3)
    signed_hhmm = rpad(translate(offset, "Z:", "+"), 5, "0")
    normalized_offset = replace(
        overlay(signed_hhmm, lit(":"), 4, 0), lit("-00:00"), lit("+00:00")
    )
    formatted = concat(
        translate(padded, " ", "T"), when(offset == "", "").otherwise(normalized_offset)
    )
    return (
        when(parsed.isNull(), None)
        .when(text.rlike(_ISO_8601_CANONICAL), replace(text, lit("Z"), lit("+00:00")))
        .otherwise(formatted)
    )


def may_fall_between(text: Column, start_date: date, end_date: date) -> Column:
    """Prefilter unparsed ISO 8601 text by an inclusive date range; false positives are possible.

    Uses plain string comparisons, so the predicate can be pushed down to skip Parquet row groups.
    """
    lower_bound = start_date.isoformat()
    upper_bound = end_date.isoformat() + "~"
    in_compact_range = text.between(
        lower_bound.replace("-", ""), upper_bound.replace("-", "")
    )
    return text.between(lower_bound, upper_bound) | in_compact_range


def rfc3339_instant(text: Column) -> Column:
    """Parse RFC 3339 text as a timestamp, applying its UTC offset; null for any other input."""
    sign = when(text.substr(-6, 1) == "-", -1).otherwise(1)
    offset_minutes = text.substr(-5, 2).try_cast("long") * 60 + text.substr(
        -2, 2
    ).try_cast("long")
    offset_micros = when(text.endswith("Z"), 0).otherwise(
        sign * offset_minutes * to_micros(MINUTE)
    )
    since_epoch = _extract_timestamp(text, _RFC_3339) - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    seconds = since_epoch.cast("decimal(18,6)")
    return timestamp_micros((seconds * 1_000_000).cast("long") - offset_micros)


def _extract_timestamp(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit("")).try_cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - _EPOCH)))


def floor_to_step(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(_step_micros(step))))


def step_end(timestamp: Column | str, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step``; intervals are start-exclusive and end-inclusive."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(_step_micros(step))))


def _step_micros(step: timedelta) -> int:
    if to_micros(step) <= 0:
        raise ValueError(f"A step must be longer than zero, not {step}")
    return to_micros(step)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
