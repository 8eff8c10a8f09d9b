"""Column expressions for formatting conversation turns as training text and parsing them back.

    <s><<SYS>>Be brief.<</SYS>>[INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

Text and roles are escaped by doubling backslashes and inserting a backslash after the first character
of each marker. This prevents content from opening or closing a turn, and unescaping is lossless.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

START = "<s>"
# Opening and closing markers for the standard roles. Other roles are named explicitly after ROLE_OPEN.
TURN_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_CLOSE = "[/ROLE]"

_CLOSERS = (*(closer for _, closer in TURN_MARKERS.values()), ROLE_CLOSE)
MARKERS = (
    START,
    *(opener for opener, _ in TURN_MARKERS.values()),
    ROLE_OPEN,
    ROLE_TEXT,
    *_CLOSERS,
)

_PAGE_CHARS = 1024


def escape(text: Column) -> Column:
    """Reversibly escape all template markers and backslashes in ``text``."""
    marker_start_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in MARKERS
    )
    return regexp_replace(text, rf"(?=[\\<\[])(?:\\|{marker_start_pattern})", r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the escaping added by :func:`escape`."""
    return regexp_replace(text, r"\\(.)", "$1")


def opener(role: Column) -> Column:
    """Return the opening marker for a turn with the given role."""
    role_cases = [
        when(role == name, marker) for name, (marker, _) in TURN_MARKERS.items()
    ]
    return coalesce(*role_cases, concat(lit(ROLE_OPEN), escape(role), lit(ROLE_TEXT)))


def closer(role: Column) -> Column:
    """Return the closing marker for a turn with the given role."""
    role_cases = [
        when(role == name, marker) for name, (_, marker) in TURN_MARKERS.items()
    ]
    return coalesce(*role_cases, lit(ROLE_CLOSE))


def parse_turns(formatted_text: Column) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        role_cases = [
            when(
                turn.startswith(marker),
                _build_turn(lit(name), _strip_prefix(turn, marker)),
            )
            for name, (marker, _) in TURN_MARKERS.items()
        ]
        role, text = (
            substring_index(_strip_prefix(turn, ROLE_OPEN), ROLE_TEXT, side)
            for side in (1, -1)
        )
        return coalesce(*role_cases, _build_turn(unescape(role), text))

    turns = split(
        _strip_prefix(formatted_text, START),
        rf"(?=[<\[])(?:{'|'.join(map(re.escape, _CLOSERS))})",
    )
    return transform(array_remove(turns, ""), parse_turn)


def masked_text(formatted_text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask spans.

    Spark locates a code point by scanning from the start of the string, so the text is first split
    into fixed-size pages and each span scans only the pages it overlaps.
    """

    def extract_spans(pages: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: unescape(
                    _paged_substring(pages, span["start"], span["end"])
                ),
            ),
            "",
        )

    pages = regexp_extract_all(formatted_text, lit(rf"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    # Wrap the pages in a single-element array so the split is evaluated once rather than per span.
    return transform(array(pages), extract_spans)[0]


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    page_indices = sequence(
        (start / _PAGE_CHARS).cast("int"), (end / _PAGE_CHARS).cast("int")
    )
    page_text = array_join(transform(page_indices, lambda index: get(pages, index)), "")
    return page_text.substr(start % _PAGE_CHARS + 1, end - start)


def _strip_prefix(text: Column, prefix: str) -> Column:
    return substr(text, lit(len(prefix) + 1))


def _build_turn(role: Column, escaped_text: Column) -> Column:
    return struct(role.alias("role"), unescape(escaped_text).alias("text"))
