"""Validate and normalize semi-structured records.

These operators derive typed columns from the variant column ``record``. None of them shuffles,
so they support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    hour,
    is_variant_null,
    lit,
    map_filter,
    nullif,
    struct,
    to_json,
    when,
)

from millrace.functions import json_values as js
from millrace.functions.numbers import (
    VALUE_CAP,
    bucket_value,
    cap_value,
    coerce_value,
    exceeds_cap,
)
from millrace.functions.times import (
    canonical_iso,
    timestamp_literal,
    parse_timestamp_ntz,
)

VALID = "valid"
INVALID = "invalid"
MALFORMED = "malformed"

TYPED_FIELDS = ("id", "type", "name", "timestamp", "value")
CLEANED_COLUMNS = (
    "id",
    "type",
    "name",
    "timestamp",
    "date",
    "hour",
    "value",
    "was_capped",
    "value_category",
    "processed_at",
)
# Raw source data preserved alongside the typed columns.
ORIGINAL_COLUMNS = ("value_raw", "other_json", "rescued_json")

_FALSE_OR_ZERO_PATTERN = (
    r"\A *+(?:(?i:false)|[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?) *+\z"
)


def parse_records(rows: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Parse a JSON string column into ``record``, which is null unless the input is a strict JSON object."""
    return js.with_json_object(rows, "record", col(json_col), exact_numbers=True)


def pack_records(
    rows: DataFrame, columns: Sequence[str], ignore_null_fields: bool = True
) -> DataFrame:
    """Replace ``columns`` with a single ``record`` variant so that any table can be cleaned.

    Columns cannot distinguish missing fields from nulls; ``ignore_null_fields`` treats nulls as missing.
    String columns, such as those read from CSV, are cast where the cleaning rules require it. An ``id``
    of digits becomes an integer, with the original string kept in ``id_text``. An ``is_valid`` of
    ``false`` (case-insensitive) or zero becomes boolean false.
    """
    fields = {name: col(f"`{name}`") for name in columns}
    string_cols = {
        name for name, dtype in rows.dtypes if dtype == "string" and name in fields
    }
    passthrough_cols = [col(name) for name in rows.columns if name not in columns]
    if "id" in string_cols:
        numeric_id = when(
            fields["id"].rlike(r"\A[+-]?[0-9]++\z"), fields["id"]
        ).try_cast("bigint")
        passthrough_cols.append(fields["id"].alias("id_text"))
        fields["id"] = coalesce(
            numeric_id.cast("variant"), fields["id"].cast("variant")
        )
    if "is_valid" in string_cols:
        when_falsy = when(
            fields["is_valid"].rlike(_FALSE_OR_ZERO_PATTERN), lit(False).cast("variant")
        )
        fields["is_valid"] = when_falsy.otherwise(
            nullif(fields["is_valid"], lit("")).cast("variant")
        )
    options = {
        "ignoreNullFields": str(ignore_null_fields).lower(),
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    packed = to_json(
        struct(*[value.alias(name) for name, value in fields.items()]), options
    )
    return js.with_json_object(
        rows.select(*passthrough_cols, packed.alias("_packed")),
        "record",
        col("_packed"),
    ).drop("_packed")


def verdict(record: Column | str = "record") -> Column:
    """Classify a record as ``malformed`` (not an object), ``invalid`` (falsy ``is_valid``) or ``valid``."""
    return (
        when(~js.is_object(record), MALFORMED)
        .when(js.is_falsy(js.member(record, "is_valid")), INVALID)
        .otherwise(VALID)
    )


def validate_rows(rows: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """Add a ``verdict`` column with the validation status of each row's JSON record."""
    return parse_records(rows, json_col).withColumn("verdict", verdict()).drop("record")


def filter_valid(records: DataFrame) -> DataFrame:
    """Keep JSON objects whose ``is_valid`` is missing or truthy (not false, null, zero or empty)."""
    return records.filter(verdict() == VALID)


def derive_date_hour(rows: DataFrame, time: Column) -> DataFrame:
    """Add ``date`` and ``hour`` columns derived from a wall-clock timestamp."""
    return rows.withColumns({"date": time.cast("date"), "hour": hour(time)})


def normalize_timestamp(records: DataFrame) -> DataFrame:
    """Add ``timestamp`` in canonical ISO 8601 format, plus ``date`` and ``hour`` without time zone conversion.

    An unparseable value is kept as a string, with a null date and hour.
    """
    raw_value = js.member("record", "timestamp")
    text = col("_text")
    parsed = col("_parsed")
    original_text = coalesce(
        text, when(~is_variant_null(raw_value), js.render(raw_value))
    )
    return (
        records.withColumn("_text", js.string_member("record", "timestamp"))
        .withColumn("_parsed", parse_timestamp_ntz(text))
        .withColumn("timestamp", coalesce(canonical_iso(text, parsed), original_text))
        .transform(derive_date_hour, parsed)
        .drop("_text", "_parsed")
    )


def normalize_value(records: DataFrame, cap: float = VALUE_CAP) -> DataFrame:
    """Add the capped numeric ``value``, plus ``was_capped``, ``value_category`` and ``value_raw``.

    A non-numeric value gets the category ``unknown`` and, if it is a string, is preserved in
    ``value_raw``. A missing field gets a null category. ``was_capped`` is true or null.
    """
    raw_value = col("_given")
    number = col("_number")
    capped = cap_value(number, cap)
    category = coalesce(bucket_value(capped), when(raw_value.isNotNull(), "unknown"))
    return (
        records.withColumn("_given", js.member("record", "value"))
        .withColumn("_number", coerce_value(raw_value))
        .withColumns(
            {
                "value": capped,
                "was_capped": when(exceeds_cap(number, cap), True),
                "value_category": category,
                "value_raw": when(number.isNull(), js.as_string(raw_value)),
            }
        )
        .drop("_given", "_number")
    )


def stamp_processed_at(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``processed_at``. The time is captured once on the driver, so all outputs share the same value."""
    return rows.withColumn("processed_at", timestamp_literal(at or datetime.now(UTC)))


def normalize_records(records: DataFrame, at: datetime | None = None) -> DataFrame:
    """Replace ``record`` with :data:`CLEANED_COLUMNS` and :data:`ORIGINAL_COLUMNS`. No rows are dropped.

    ``other_json`` holds all fields without a dedicated column. ``rescued_json`` holds fields with a
    type mismatch, such as a string ID, and is null if there are none.
    """
    extra_fields = map_filter(
        js.as_members("record"), lambda name, _: ~name.isin(*TYPED_FIELDS)
    )
    typed = {name: col(name) for name in TYPED_FIELDS} | {
        "timestamp": js.string_member("record", "timestamp")
    }
    raw = {name: js.member("record", name) for name in TYPED_FIELDS}
    mismatches = {
        name: when(typed[name].isNull() & ~is_variant_null(value), value)
        for name, value in raw.items()
    }
    rescued = js.render(
        struct(*[value.alias(name) for name, value in mismatches.items()])
    )
    output_cols = (*CLEANED_COLUMNS, *ORIGINAL_COLUMNS)
    passthrough_cols = [
        name for name in records.columns if name not in (*output_cols, "record")
    ]
    return (
        records.transform(normalize_timestamp)
        .transform(normalize_value)
        .transform(stamp_processed_at, at)
        .withColumns(
            {
                "id": js.as_integer(raw["id"]),
                "type": js.string_member("record", "type"),
                "name": js.string_member("record", "name"),
                "other_json": js.render(extra_fields),
            }
        )
        .withColumn(
            "rescued_json", when(coalesce(*mismatches.values()).isNotNull(), rescued)
        )
        .select(*passthrough_cols, *output_cols)
    )


def explode_rescued_fields(cleaned: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``rescued_json`` into one row per field.

    Each row has ``keep_cols``, ``member``, ``kind``, ``original_text`` and ``original_json``.
    ``original_text`` is the unquoted string or verbatim scalar, and is null for arrays and objects.
    """
    rescued = parse_records(
        cleaned.select(*keep_cols, "rescued_json").dropna(subset="rescued_json"),
        "rescued_json",
    )
    exploded = rescued.select(
        *keep_cols, explode(js.as_members("record")).alias("member", "given")
    )
    annotated = exploded.withColumns(
        {"kind": js.json_kind("given"), "original_json": js.render("given")}
    )
    text = when(col("kind").isin("boolean", "number"), col("original_json")).otherwise(
        js.as_string("given")
    )
    return annotated.select(
        *keep_cols, "member", "kind", text.alias("original_text"), "original_json"
    )


def clean_records(records: DataFrame, at: datetime | None = None) -> DataFrame:
    """Drop invalid records and normalize the rest."""
    return normalize_records(filter_valid(records), at)
