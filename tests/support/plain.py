"""Pure-Python, row-by-row reference implementation of the record rules, used to verify Spark results."""

import codecs
import csv
import io
import json
import re
from bisect import bisect_right
from datetime import datetime

import pyarrow.parquet as pq

from millrace.sources.tables import table_path

INVALID = object()

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d|\d{8})"
    r"([T ](\d\d|\d\d:?\d\d|(\d\d:\d\d:\d\d|\d{6})(\.\d+)?)(Z|[+-]\d\d(:?[0-5]\d)?)?)?",
    re.ASCII,
)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def parse_strict_json(text: str | None) -> object:
    """Return the parsed JSON value, or :data:`INVALID` if parsing fails."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def parse_json_records(text: str | None) -> list | None:
    """Return the records in a JSON document, or None if it is malformed."""
    match parse_strict_json(text):
        case {"data": records} | {"results": records} | (list() as records):
            return records if isinstance(records, list) else None
        case record:
            return None if record is INVALID else [record]


def verdict(record: object) -> str:
    if not isinstance(record, dict):
        return "malformed"
    return "valid" if record.get("is_valid", True) else "invalid"


def iso_time(text: object) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if _ISO_TIMESTAMP_PATTERN.fullmatch(text)
            else None
        )
    except (TypeError, ValueError):
        return None


def number(value: object) -> float | None:
    if isinstance(value, str) and not value.strip().isascii():
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def cleaned(record: dict) -> tuple:
    """Return the cleaned record as (id, type, name, timestamp, date, hour, value, was_capped, value_category)."""
    record_id = record.get("id")
    raw_timestamp = record.get("timestamp")
    value = number(record.get("value"))
    base_fields = [
        record_id if type(record_id) is int and -(2**63) <= record_id < 2**63 else None
    ]
    base_fields += [
        record[field] if isinstance(record.get(field), str) else None
        for field in ("type", "name")
    ]
    if timestamp := iso_time(raw_timestamp):
        time_fields = (timestamp.isoformat(), timestamp.date(), timestamp.hour)
    elif raw_timestamp is None or isinstance(raw_timestamp, str):
        time_fields = (raw_timestamp, None, None)
    else:
        time_fields = (json.dumps(raw_timestamp, separators=(",", ":")), None, None)
    if value is None:
        return (
            *base_fields,
            *time_fields,
            None,
            None,
            "unknown" if "value" in record else None,
        )
    category = ("low", "medium", "high", "very_high")[bisect_right((20, 50, 80), value)]
    return (
        *base_fields,
        *time_fields,
        min(value, 100.0),
        value > 100 or None,
        category,
    )


def decode_content(content: bytes, declared_encoding: str | None) -> str | None:
    encoding = "utf-8" if declared_encoding is None else declared_encoding.lower()
    has_bom = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    if encoding not in ("utf-8", "iso-8859-1") and not (
        encoding == "utf-16" and has_bom
    ):
        return None
    try:
        return content.decode(encoding)
    except UnicodeDecodeError:
        return None


def read_landed_files(
    data_dir: str, content_type: str
) -> list[tuple[dict, str | None]]:
    """Return (upload, decoded text) pairs for landing bucket uploads of the given content type."""
    return [
        (upload, decode_content(upload["content"], upload["text_encoding"]))
        for upload in read_rows(data_dir, "object_uploads")
        if (upload["bucket_name"], upload["content_type"]) == ("landing", content_type)
        and upload["content"] is not None
    ]


def parse_csv_records(text: str) -> list[list[str | None]]:
    """Parse the CSV records after the header without validating their field counts."""
    records = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]
    return [[field or None for field in fields] for fields in records[1:]]
