"""Numeric parsing for text and JSON, and business rules for capping and bucketing record values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, regexp_replace, when

from millrace.functions.json_values import as_double, as_string

VALUE_CAP = 100.0

# Value categories by exclusive upper bound; everything else is the top category.
VALUE_BUCKETS = ((20.0, "low"), (50.0, "medium"), (80.0, "high"))
TOP_BUCKET = "very_high"


def _decimal_pattern(digits: str) -> str:
    return rf"(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


# Spark's cast also accepts Java literals such as "7d" and "0x1p4", so validate with a regex first.
_SPACE = r"\p{IsWhite_Space}"
_PLAIN_NUMBER = rf"\A *+[+-]?{_decimal_pattern('[0-9]++')} *+\z"
_GROUPED = _decimal_pattern("[0-9]++(?:_[0-9]++)*+")
_LENIENT_NUMBER = rf"\A{_SPACE}*+[+-]?(?:{_GROUPED}|(?i:inf|infinity)){_SPACE}*+\z"
_NOT_A_NUMBER = rf"\A{_SPACE}*+[+-]?(?i:nan){_SPACE}*+\z"


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def finite_decimal(text: Column) -> Column:
    """Parse decimal text (optional sign, decimal point and exponent) as a double; null if invalid or not finite."""
    return when(text.rlike(_PLAIN_NUMBER), finite(text.try_cast("double")))


def lenient_number(text: Column) -> Column:
    """Parse text as a double, also accepting ``1_000``, ``inf``, ``nan`` and any surrounding whitespace."""
    cleaned_text = regexp_replace(text, f"[_{_SPACE}]", "")
    number = when(text.rlike(_LENIENT_NUMBER), cleaned_text.try_cast("double"))
    return number.when(text.rlike(_NOT_A_NUMBER), float("nan"))


def coerce_value(value: Column) -> Column:
    """Coerce a JSON number, boolean (1 or 0) or numeric string to a double; anything else becomes null."""
    text = as_string(value)
    return when(text.isNull(), as_double(value)).otherwise(lenient_number(text))


def exceeds_cap(number: Column, cap: float = VALUE_CAP) -> Column:
    """Return whether a number exceeds the cap. False for NaN, although Spark orders it above all numbers."""
    return (number > cap) & ~isnan(number)


def cap_value(number: Column, cap: float = VALUE_CAP) -> Column:
    """Clamp the number to at most ``cap``. There is no lower bound."""
    return when(exceeds_cap(number, cap), float(cap)).otherwise(number)


def bucket_value(
    number: Column,
    buckets: Sequence[tuple[float, str]] = VALUE_BUCKETS,
    top_bucket: str = TOP_BUCKET,
) -> Column:
    """Return the first bucket label whose upper bound exceeds the number, else ``top_bucket``; null for null input."""
    category = when(number.isNull(), None)
    for upper_bound, label in buckets:
        category = category.when(number < upper_bound, label)
    return category.otherwise(top_bucket)
