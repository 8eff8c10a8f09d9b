"""Helpers for building small input tables from partially specified rows."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS

START = datetime(2024, 3, 10, tzinfo=UTC)

# Default values for non-nullable columns, excluding each table's ID column.
DEFAULTS = {
    "workflows": {"workflow_name": "intake"},
    "workflow_runs": {
        "workflow_id": 1,
        "run_name": "run",
        "status": "success",
        "start_time": START,
    },
    "run_inputs": {},
    "api_responses": {
        "request_id": 1,
        "attempt": 1,
        "requested_at": START,
        "http_method": "GET",
        "url": "https://feed.test/records",
        "status_code": 200,
    },
    "object_uploads": {"bucket_name": "landing", "uploaded_at": START},
    "raw_workflow_data": {"loaded_at": START},
    "shop_orders": {},
    "scraped_lines": {
        "read_at": START,
        "host": "a.test",
        "scrape_job": "cli_logs",
        "line": "",
    },
    "log_entries": {
        "event_time": START,
        "host": "a.test",
        "line": "",
        "received_at": START,
    },
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(**offset)


def fill_defaults(
    table_name: str, rows: Iterable[dict], first_id: int = 1
) -> list[dict]:
    """Add a sequential ID and default values to rows that omit them."""
    id_column = SCHEMAS[table_name].split()[0]
    return [
        {id_column: row_id, **DEFAULTS[table_name], **row}
        for row_id, row in enumerate(rows, first_id)
    ]


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema and defaults of the given input table."""
    return create_df(spark, SCHEMAS[table_name], fill_defaults(table_name, rows))


def create_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single ``text`` column."""
    return create_df(spark, "text string", [(value,) for value in values])


def make_request_log_entry(
    event: str, request_id: object, event_time: datetime, **fields: object
) -> dict:
    """Build an API service log entry; ``event`` is ``started`` or ``finished``."""
    line = json.dumps({"event": f"Request {event}", "request_id": request_id, **fields})
    return {"service": "api", "event_time": event_time, "line": line}
