"""DuckDB SQL fragments shared by the ``*_sql`` modules.

DuckDB's JSON parser is more lenient than the library's: it accepts ``NaN`` and trailing commas, and
uses the first of any duplicate keys. The tests check those cases against Python's parser instead.
"""


def json_object(text: str) -> str:
    """Return SQL that yields the text if it is a JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def string_at(json: str, path: str) -> str:
    """Return SQL that extracts the JSON value at ``path`` if it is a string, otherwise null."""
    return (
        f"if(json_type({json}, '$.{path}') = 'VARCHAR', ({json} ->> '$.{path}'), NULL)"
    )


def integer_at(json: str, path: str) -> str:
    """Return SQL that extracts the JSON value at ``path`` if it is a 64-bit integer, otherwise null."""
    is_integer = f"json_type({json}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(({json} ->> '$.{path}') AS BIGINT), NULL)"


def verdict(json: str) -> str:
    """Return SQL that classifies a record as malformed, invalid or valid."""
    return f"""CASE
        WHEN json_type({json}) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN ({json} -> '$.is_valid')::VARCHAR IN ('false', 'null', '""', '[]', '{{}}')
          OR try_cast(({json} -> '$.is_valid')::VARCHAR AS DOUBLE) = 0 THEN 'invalid'
        ELSE 'valid' END"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def step_end(timestamp: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp up to a multiple of ``seconds``."""
    interval = f"INTERVAL {seconds} SECOND"
    shifted = f"({timestamp} AT TIME ZONE 'UTC') - INTERVAL 1 MICROSECOND"
    return f"((time_bucket({interval}, {shifted}) + {interval}) AT TIME ZONE 'UTC')"


_ISO_8601_PATTERN = (
    r"^(\d{4}-\d\d-\d\d|\d{8})"
    r"(?:[T ]((?:[01]\d|2[0-3])(?::?[0-5]\d|(?::[0-5]\d:|[0-5]\d)[0-5]\d(?:\.\d+)?)?)"
    r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?$"
)


def iso_part(text: str, group: int) -> str:
    """Return SQL that extracts the date (1), time (2) or offset (3) of an ISO 8601 string; empty if absent."""
    return f"regexp_extract({text}, '{_ISO_8601_PATTERN}', {group})"


def parse_local_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a local timestamp, ignoring any offset; null if invalid."""
    digits = (
        rf"regexp_replace({iso_part(text, 1)} || {iso_part(text, 2)}, '\D', '', 'g')"
    )
    return f"if({text} LIKE '0000%', NULL, try_strptime(rpad({digits}, 20, '0'), '%Y%m%d%H%M%S%f'))"


_DIGITS_PATTERN = r"\d+(_\d+)*"
_NUMBER_PATTERN = rf"(?i)\s*[+-]?(({_DIGITS_PATTERN}(\.({_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?|inf|infinity|nan)\s*"


def select_normalized(source_query: str) -> str:
    """Return a query that adds the cleaned columns to a relation with the JSON column ``record``."""
    return f"""
    SELECT * EXCLUDE (written, wall, zone, number),
           {integer_at("record", "id")} AS id,
           {string_at("record", "type")} AS type,
           {string_at("record", "name")} AS name,
           coalesce(
               replace(strftime(wall, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
               || CASE WHEN zone = '' THEN ''
                       WHEN trim(zone, 'Z+-0') = '' THEN '+00:00'
                       ELSE zone[:3] || ':' || rpad(zone[4:], 2, '0') END,
               record ->> '$.timestamp') AS timestamp,
           wall::DATE AS date,
           hour(wall)::INT AS hour,
           if(number > 100 AND NOT isnan(number), 100, number) AS value,
           if(number > 100 AND NOT isnan(number), true, NULL) AS was_capped,
           CASE WHEN NOT json_exists(record, '$.value') THEN NULL
                WHEN number IS NULL THEN 'unknown'
                WHEN number < 20 THEN 'low'
                WHEN number < 50 THEN 'medium'
                WHEN number < 80 THEN 'high'
                ELSE 'very_high' END AS value_category,
           if(number IS NULL, {string_at("record", "value")}, NULL) AS value_raw
    FROM (
        SELECT *,
               {string_at("record", "timestamp")} AS written,
               {parse_local_timestamp("written")} AS wall,
               replace({iso_part("written", 3)}, ':', '') AS zone,
               CASE WHEN json_type(record, '$.value') = 'BOOLEAN'
                    THEN (record ->> '$.value')::BOOLEAN::DOUBLE
                    WHEN regexp_full_match(record ->> '$.value', '{_NUMBER_PATTERN}')
                    THEN replace(record ->> '$.value', '_', '')::DOUBLE END AS number
        FROM ({source_query}))"""


RAW_RECORDS = f"SELECT row_id, run_id, loaded_at, {json_object('raw_json')} AS record FROM raw_workflow_data"

VALIDATED_ROWS = f"""
    SELECT *, {json_object("raw_json")} AS record, {verdict("record")} AS verdict
    FROM raw_workflow_data"""

CLEANED_RECORDS = select_normalized(
    f"FROM ({RAW_RECORDS}) WHERE {verdict('record')} = 'valid'"
)

STAGED_ROWS = rf"""
    SELECT row_id, id, type, run_id, loaded_at, raw_json, landed.timestamp AS raw_timestamp,
           {parse_local_timestamp("landed.timestamp")} AS timestamp,
           CASE WHEN regexp_full_match(landed.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN if(isfinite(landed.value::DOUBLE), landed.value::DOUBLE, NULL) END AS value
    FROM raw_workflow_data landed"""

SUMMARY_AGGREGATES = """
    count(*) AS record_count,
    count(*) FILTER (type = 'type1') AS type1_count,
    count(*) FILTER (type = 'type2') AS type2_count,
    avg(value) AS average_value, min(value) AS min_value, max(value) AS max_value"""

DAILY_SUMMARY = f"SELECT timestamp::DATE AS date, {SUMMARY_AGGREGATES} FROM ({STAGED_ROWS}) GROUP BY 1"

RESPONSE_DOCUMENTS = """
    SELECT *,
           if(json_valid(body), body, NULL)::JSON AS document,
           CASE WHEN json_type(document) = 'ARRAY' THEN 'array'
                WHEN json_exists(document, '$.data') THEN 'data'
                WHEN json_exists(document, '$.results') THEN 'results'
                WHEN document IS NOT NULL THEN 'single' END AS envelope,
           CASE envelope WHEN 'array' THEN document
                         WHEN 'single' THEN json_array(document)
                         ELSE document -> ('$.' || envelope) END AS chosen,
           if(json_type(chosen) = 'ARRAY', json_extract(chosen, '$[*]'), NULL) AS records
    FROM api_responses WHERE status_code < 400"""

RESPONSE_RECORDS = f"""
    SELECT response_id, (generate_subscripts(records, 1) - 1)::INT AS position, envelope,
           unnest(records) AS record
    FROM ({RESPONSE_DOCUMENTS})"""

API_REQUESTS = rf"""
    WITH lines AS (
        SELECT event_time, {json_object("line")} AS json,
               {string_at("json", "request_id")} AS request_id, {string_at("json", "event")} AS event
        FROM log_entries WHERE service = 'api' AND request_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_id, event ORDER BY event_time, entry_id) = 1)
    SELECT request_id, s.event_time AS started_at, f.event_time AS finished_at,
           {string_at("coalesce(s.json, f.json)", "method")} AS method,
           {string_at("coalesce(s.json, f.json)", "path")} AS path,
           {string_at("coalesce(s.json, f.json)", "client_host")} AS client_host,
           CASE WHEN {integer_at("f.json", "status_code")} BETWEEN 100 AND 599
                THEN (f.json ->> 'status_code')::INT END AS status_code,
           CASE WHEN regexp_full_match({string_at("f.json", "process_time_ms")}, '\d{{1,10}}\.\d\d')
                THEN (f.json ->> 'process_time_ms')::DECIMAL(12, 2) END AS duration_ms
    FROM (FROM lines WHERE event = 'Request started') s
    FULL JOIN (FROM lines WHERE event = 'Request finished') f USING (request_id)"""
