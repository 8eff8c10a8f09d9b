"""Workarounds to round-trip JSON through a variant when Spark's parser would alter or reject it.

The parser rounds or reformats some numbers, and rejects input with 1,000 nesting levels or digits, keys
of 50,000 characters or strings of 20 million. Such parts are wrapped in sentinel-tagged strings before
parsing and unwrapped after serialization. Everything runs in Spark SQL, so no row leaves the JVM. The
steps are SQL strings because each must bind its input to a variable within a single expression, which
is evaluated only for rejected rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    replace,
    try_variant_get,
    when,
)

# Text shorter than this cannot hit any parser limit.
MIN_OVER_LIMIT_LENGTH = 1000

_SENTINEL = "verbatim:3f9c1e7a"
_QUOTE = f"{_SENTINEL}/quote"
_BACKSLASH = f"{_SENTINEL}/backslash"
_KEPT_LEVELS, _LONGEST_NAME = 200, 49_000

_STRING = r'"(?:[^"\\]++|\\.)*+"?+'
_NUMBER_END = r"(?![0-9.eE+-])"
_NUMBER = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_NUMBER_END}"
# Numbers that Spark round-trips unchanged.
_SAFE_NUMBER = rf"(?!-0(?!\.))-?[0-9]{{1,19}}+(?:\.[0-9]{{1,18}}+(?<!0))?{_NUMBER_END}"
_UP_TO_UNSAFE_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++|{_SAFE_NUMBER})*+)({_NUMBER})'
_WRAPPED_NUMBER = f'$1{{"{_SENTINEL}":"$2"}}'

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxStringLen', '2147483647')"""

# Tokenize ``text`` into ``pieces``: strings, brackets and the text between. Oversized keys move to their own field.
_TOKENS_SQL = rf"""
    transform(
        regexp_extract_all(
            regexp_replace(text, r'{_UP_TO_UNSAFE_NUMBER}', '{_WRAPPED_NUMBER}'),
            r'(?s){_STRING}(?:\s*+:)?|[^"\[\]{{}}]++|.', 0),
        (piece, place) -> if(
            length(piece) > {_LONGEST_NAME} AND startswith(piece, '"') AND endswith(piece, ':'),
            printf('"{_SENTINEL}%010da":%s,"{_SENTINEL}%010db":', place, left(piece, length(piece) - 1), place),
            piece))"""

# Compute ``cuts`` from ``pieces``: the token offsets where nesting crosses the depth limit in either direction.
_SPLIT_POINTS_SQL = f"""
    aggregate(
        transform(pieces, piece -> int(piece IN ('[', '{{')) - int(piece IN (']', '}}'))),
        struct(0 AS place, 0 AS depth, array(0) AS cuts),
        (so_far, step) -> struct(so_far.place + 1, so_far.depth + step, CASE
            WHEN step = 1 AND so_far.depth = {_KEPT_LEVELS} THEN so_far.cuts || array(so_far.place)
            WHEN step = -1 AND so_far.depth = {_KEPT_LEVELS + 1} THEN so_far.cuts || array(so_far.place + 1)
            ELSE so_far.cuts END),
        done -> done.cuts || array(done.place))"""

# Encode ``stretch``, a fragment nested beyond the depth limit, as a single JSON string.
_WRAPPED_FRAGMENT_SQL = rf"""
    '"{_SENTINEL}<' || replace(replace(translate(stretch, '\t\r\n', ''), '"', '{_QUOTE}'), '\\', '{_BACKSLASH}')
    || '>{_SENTINEL}"' """

_DEPTH_LIMITED_JSON_SQL = f"""
    array_join(transform(
        transform(
            slice(cuts, 2, size(cuts)),
            (cut, part) -> array_join(slice(pieces, cuts[part] + 1, cut - cuts[part]), '')),
        (stretch, part) -> if(part % 2 = 0, stretch, {_WRAPPED_FRAGMENT_SQL})), '')"""

# The parser validates a skipped field at any depth; the trailing sentinel is read only if the syntax is valid.
_IS_STRICT_JSON_SQL = f"""
    from_json('{{"value":' || array_join(pieces, '') || ',"{_SENTINEL}":true}}', '`{_SENTINEL}` boolean', {_STRICT_JSON_OPTIONS})
    ['{_SENTINEL}']"""


def wrap_numbers(text: Column) -> Column:
    """Wrap the numbers in JSON text that parsing would round or reformat, preserving them verbatim."""
    return regexp_replace(text, _UP_TO_UNSAFE_NUMBER, _WRAPPED_NUMBER)


def extract_wrapped_number(value: Column | str) -> Column:
    """Return the original text of a number wrapped by :func:`wrap_numbers`, or null for any other value."""
    return try_variant_get(value, f'$["{_SENTINEL}"]', "string")


def parse_json_fallback(column: str) -> Column:
    """Parse text that may exceed parser limits into a variant (slow path); null unless it is strict JSON."""
    parse_sql = f"if({_IS_STRICT_JSON_SQL}, from_json({_bind_sql_variable('cuts', _SPLIT_POINTS_SQL, _DEPTH_LIMITED_JSON_SQL)}, 'variant', {_STRICT_JSON_OPTIONS}), NULL)"
    may_exceed_limits = (
        f"octet_length({column}) > {_LONGEST_NAME} OR regexp_count({column}, r'[\\[{{]') >= {MIN_OVER_LIMIT_LENGTH} "
        f"OR {column} RLIKE '[0-9.eE+-]{{{MIN_OVER_LIMIT_LENGTH}}}'"
    )
    return expr(
        f"if({may_exceed_limits}, {_bind_sql_variable('text', column, _bind_sql_variable('pieces', _TOKENS_SQL, parse_sql))}, NULL)"
    )


def unwrap(json_text: Column) -> Column:
    """Restore all wrapped numbers, keys and fragments in serialized JSON."""
    unescaped = replace(
        replace(json_text, lit(_QUOTE), lit('"')), lit(_BACKSLASH), lit("\\")
    )
    wrapper_pattern = rf'\{{"{_SENTINEL}":"([^"]*+)"\}}|"{_SENTINEL}[0-9]++a":|,"{_SENTINEL}[0-9]++b"|"{_SENTINEL}<|>{_SENTINEL}"'
    return when(
        json_text.contains(_SENTINEL), regexp_replace(unescaped, wrapper_pattern, "$1")
    ).otherwise(json_text)


def _bind_sql_variable(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
