"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import table_path
from tests.support.build import timestamp_at, fill_defaults, make_request_log_entry

# Starting ID for each table's edge-case rows.
BASE_ID = -1000

_TIMESTAMPS = [
    "0001-01-01",
    "9999-12-31T23:59:59.9999999+23:59",
    "1582-10-10T12",
    "0000-01-01",
    "2024-03-10T02:30:00",
    "20240309T2359-0000",
    "2024-03-10T24:00:00",
    "2024-03-10\n",
    20240310,
    None,
]
_VALUES = [
    "1e999",
    "-inf",
    "+nan",
    "1_0.0_1",
    "1__0",
    " 5\t",
    100,
    100.000001,
    False,
    None,
]
_FLAGS = [0.0, "", [], {}, None, "0", " ", [0], True, 1e-9]
_RECORDS = [
    {
        "id": 2**63 - 5 + i,
        "timestamp": timestamp,
        "value": value,
        "type": " TYPE1",
        **flag,
    }
    for i, (timestamp, value, is_valid) in enumerate(zip(_TIMESTAMPS, _VALUES, _FLAGS))
    for flag in ({}, {"is_valid": is_valid})
]
_DOCUMENTS = [
    json.dumps(_RECORDS),
    '{"data": null, "results": [1]}',
    '{"data": [], "results": [1]}',
    '{"results": [null, 3, {"id": "4"}, []]}',
    '"just text"',
    "null",
    '{"id": 1} {"id": 2}',
    " ",
    "",
]
_JSON_FILE = {
    "content_type": "application/json",
    "run_id": BASE_ID + 1,
    "object_name": "incoming/x.json",
}
_CSV_FILE = {"content_type": "text/csv", "object_name": "incoming/x.csv"}
_CSV_CONTENT = '\r\nid,timestamp,value,type,is_valid,name\r\n1,"a\r\nb", 2 ,"",\\,"é ""x"""\n\n,,,,,\r\n1,2\n'
_LOG_TIMESTAMPS = [
    "2024-03-10T02:30:00.1234567-03:30",
    "2024-02-30T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
]
_ERROR_LOG_FIELDS = {"job": "app", "level": "error", "host": "odd.test"}

EDGE_CASE_ROWS = {
    "workflows": [
        {
            "stages": [
                None,
                {"name": None},
                {"name": "cleaning", "remove_duplicates": True},
            ]
        },
        {
            "source_type": "file",
            "error_threshold": 0,
            "fail_on_error": True,
            "stages": [{"name": ""}],
        },
        {"source_type": "API"},
    ],
    "workflow_runs": [
        {
            "workflow_id": BASE_ID,
            "status": "failed",
            "host": "odd.test",
            "end_time": timestamp_at(minutes=5),
        },
        {
            "workflow_id": BASE_ID + 1,
            "run_name": "odd",
            "host": "odd.test",
            "end_time": timestamp_at(),
        },
        {"retry_of": BASE_ID + 2},
        {"retry_of": BASE_ID + 4},
        {"retry_of": BASE_ID + 3},
        {"retry_of": BASE_ID + 4},
        {
            "retry_of": BASE_ID,
            "host": "odd.test",
            "start_time": timestamp_at(days=-900),
            "end_time": timestamp_at(days=900),
        },
        {"retry_of": BASE_ID, "workflow_id": BASE_ID + 2, "run_name": "odd"},
    ],
    "run_inputs": [
        {"run_id": run_id, "upstream_run_id": upstream_id}
        for upstream_id, run_id in [
            (BASE_ID, BASE_ID + 1),
            (BASE_ID, BASE_ID + 1),
            (BASE_ID + 1, BASE_ID + 2),
            (BASE_ID + 2, BASE_ID + 1),
            (BASE_ID + 2, BASE_ID + 3),
        ]
        + [
            (BASE_ID + 4, BASE_ID + 4),
            (BASE_ID - 1, BASE_ID + 5),
            (BASE_ID, BASE_ID - 1),
        ]
    ],
    "api_responses": [
        *[
            {"request_id": BASE_ID - i, "run_id": BASE_ID, "body": body}
            for i, body in enumerate(_DOCUMENTS)
        ],
        {"request_id": BASE_ID + 1, "status_code": 399, "run_id": BASE_ID},
        *[
            {"request_id": BASE_ID + 2, "status_code": code, "body": "[1]"}
            for code in (None, 400, 500, 503, 200)
        ],
    ],
    "object_uploads": [
        *[{**_JSON_FILE, "content": body.encode()} for body in _DOCUMENTS],
        {
            **_JSON_FILE,
            "text_encoding": "UTF-16",
            "content": '{"name": "𝄞"}'.encode("utf-16"),
        },
        {**_JSON_FILE, "text_encoding": "utf-16", "content": b"\xff\xfe\x00\xd8"},
        {**_JSON_FILE, "text_encoding": "ascii", "content": b"[{}]"},
        {**_CSV_FILE, "content": _CSV_CONTENT.encode()},
        {
            **_CSV_FILE,
            "content": _CSV_CONTENT.encode("utf-16"),
            "text_encoding": "utf-16",
        },
        {**_CSV_FILE, "content": b""},
        *[
            {"object_name": name, "content": name.encode()}
            for name in (
                "incoming",
                "incoming/",
                "incoming//./a",
                "incoming/..a",
                "/a",
                "a/../b",
            )
        ],
        {"bucket_name": "landing/incoming", "object_name": "x", "content": b""},
    ],
    "raw_workflow_data": [
        *[
            {
                "id": BASE_ID + i % 7,
                "timestamp": (
                    None if record["timestamp"] is None else str(record["timestamp"])
                ),
                "value": None if record["value"] is None else str(record["value"]),
                "type": record["type"],
                "raw_json": json.dumps(record),
                "run_id": BASE_ID + i % 2,
                "loaded_at": timestamp_at(days=i % 3),
            }
            for i, record in enumerate(_RECORDS)
        ],
        *[
            {"raw_json": text, "run_id": BASE_ID}
            for text in ("{}", "{}", "{}}", ' {"": {}} ', None, None)
        ],
        {"loaded_at": datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)},
    ],
    "shop_orders": [
        {"order_id": 2**63 - 1, "category": "Maps & Charts"},
        {
            "order_id": -(2**63),
            "order_datetime": datetime(2024, 3, 10, 2, 30, 0, 1),
            "category": "",
        },
        *[
            {
                "order_datetime": datetime(2021, 12, 31, 23, 59, 59, 999999),
                "category": category,
                "sales": sales,
            }
            for category in ("Garden\nToys", "\uff21 Toys", "😀 Toys")
            for sales in (
                Decimal("9999999999999999.99"),
                Decimal("9999999999999999.99"),
                None,
            )
        ],
    ],
    "scraped_lines": [
        *[
            {
                "line": json.dumps(
                    {
                        "timestamp": timestamp,
                        "level": "FATAL",
                        "logger": "app.",
                        "event": 3,
                    }
                )
            }
            for timestamp in _LOG_TIMESTAMPS
        ],
        {"line": '{"level": "info"} and more'},
        {
            "scrape_job": "containers",
            "container_meta": {"name": "/"},
            "line": '{"level": "info"}',
        },
        {"scrape_job": "other", "container_meta": {"name": "/x", "service": "y"}},
    ],
    "log_entries": [
        *[
            {**_ERROR_LOG_FIELDS, "event_time": timestamp_at(minutes=minutes)}
            for minutes in (0, 0, 5, 10.001, 60)
        ],
        *[
            {
                **_ERROR_LOG_FIELDS,
                "entry_id": BASE_ID - 1,
                "line": "REFUSED the connection trace_id= trace_id=k7-b",
            }
        ]
        * 3,
        {"line": '{"r\\u0075n": "odd", "exception": [3]}'},
        {"line": '{"run": ["odd"], "exception": [{"exc_type": "E", "frames": []}]}'},
        make_request_log_entry("started", "odd", timestamp_at(), path=7),
        make_request_log_entry(
            "finished", "odd", timestamp_at(seconds=30), path="/b", status_code=600
        ),
        make_request_log_entry(
            "finished", "odd", timestamp_at(seconds=99), status_code=200
        ),
        make_request_log_entry(
            "finished",
            "lone",
            timestamp_at(),
            status_code=200.0,
            process_time_ms=1.25,
            client_host="",
        ),
        make_request_log_entry("started", 5, timestamp_at()),
    ],
}


def copy_with_edge_case_rows(source_dir: str, target_dir: str) -> None:
    """Copy the input tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for table_name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(table_path(source_dir, table_name))
        edge_case_table = pa.Table.from_pylist(
            fill_defaults(table_name, rows, BASE_ID), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            table_path(target_dir, table_name),
        )
