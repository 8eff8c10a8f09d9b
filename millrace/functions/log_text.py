"""Column expressions for parsing log lines: severities, components, trace ids and message templates."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split_part,
    trim,
    try_element_at,
    when,
)

# The standard severities, least severe first, and the level aliases that map to each.
SEVERITY_LEVELS = {
    "DEBUG": ("trace", "debug"),
    "INFO": ("info", "success", "notice"),
    "WARNING": ("warn", "warning"),
    "ERROR": ("error", "exception"),
    "CRITICAL": ("critical", "fatal"),
}
DEFAULT_SEVERITY = "INFO"

TRACE_ID_PATTERN = r"trace_id=(\w+)"

WILDCARD = "<*>"

# Formatting and metadata to strip from a message: ANSI color codes, a leading timestamp with an
# optional "program[pid]:", and trace ids.
_COLOR = r"\e\[[\d;]*+m"
_HEADER = rf"\A(?:{_COLOR})*+\d{{4}}-\d\d-\d\d[T ]\d\d:\S++(?: [\w.-]++\[\d++\]:)?"
_DECORATION = rf"{_HEADER}|{_COLOR}| (?i:(?:[a-z]++_)?trace_id)=\S*+"

# Variable tokens: any word containing a digit, and the value in "name=value".
_VARIABLE_WORD = r"(?<!\S)(?:([A-Za-z_]++=)\S++|[^\s\d]*+\d\S*+)"


def map_severity(level: Column) -> Column:
    """Map a log level to its standard severity, ignoring case; unknown and null levels default to INFO."""
    pairs = [
        (alias, severity)
        for severity, aliases in SEVERITY_LEVELS.items()
        for alias in aliases
    ]
    severity_map = create_map(*[lit(text) for pair in pairs for text in pair])
    return coalesce(try_element_at(severity_map, lower(level)), lit(DEFAULT_SEVERITY))


def severities_at_or_above(min_severity: str | None) -> list[str]:
    """Return the severities at or above ``min_severity`` (case-insensitive; INFO if unrecognized)."""
    severities = list(SEVERITY_LEVELS)
    name = (min_severity or "").upper()
    return severities[
        severities.index(name if name in severities else DEFAULT_SEVERITY) :
    ]


def derive_component(component: Column, logger: Column, package: str = "app") -> Column:
    """Return the component, falling back to the segment after ``package`` in the logger name."""
    prefix = package + "."
    segment = split_part(logger, lit("."), lit(prefix.count(".") + 1))
    return coalesce(component, when(logger.startswith(prefix), segment))


def extract_trace_id(line: Column) -> Column:
    """Return the first trace id in a raw log line, or null if there is none."""
    return nullif(regexp_extract(line, TRACE_ID_PATTERN, 1), lit(""))


def contains_phrase(line: Column, phrase: str) -> Column:
    """Return whether the line contains the literal phrase, ignoring ASCII case."""
    escaped_phrase = "".join(
        "\\" + char if char in string.punctuation else char for char in phrase
    )
    return line.rlike("(?i)" + escaped_phrase)


def normalize_digits(text: Column) -> Column:
    """Replace every run of digits with ``0``."""
    return regexp_replace(text, "[0-9]+", "0")


def extract_message(event: Column, line: Column) -> Column:
    """Extract the log message, stripping metadata and normalizing whitespace.

    Uses the event field of a JSON line, even a truncated one, and falls back to the raw line.
    """
    truncated_event = regexp_extract(line, r'"event"\s*+:\s*+"((?:[^"\\]++|\\.)*+)', 1)
    text = coalesce(event, when(line.startswith("{"), truncated_event), line)
    return trim(regexp_replace(regexp_replace(text, _DECORATION, ""), r"\s++", " "))


def mask_variables(text: Column) -> Column:
    """Replace words containing digits and the values in ``name=value`` pairs with a wildcard."""
    return regexp_replace(text, _VARIABLE_WORD, "$1" + WILDCARD)
