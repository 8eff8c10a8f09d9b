"""The warehouse's input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Location
from millrace.sources.tasks import repartition_for_parallelism

SCHEMAS = {
    "workflows": """
        workflow_id bigint, workflow_name string, owner_team string, cron string,
        source_type string,
        stages array<struct<name: string, remove_duplicates: boolean, add_timestamps: boolean>>,
        error_threshold int, fail_on_error boolean""",
    "workflow_runs": """
        run_id bigint, workflow_id bigint, run_name string, host string, started_by string,
        status string, start_time timestamp_ltz, end_time timestamp_ltz, param_date date,
        retry_of bigint""",
    "run_inputs": "run_id bigint, upstream_run_id bigint, asset_name string",
    "api_responses": """
        response_id bigint, request_id bigint, run_id bigint, attempt int,
        requested_at timestamp_ltz, http_method string, url string, status_code int,
        elapsed_ms int, body string""",
    "object_uploads": """
        upload_id bigint, run_id bigint, bucket_name string, object_name string,
        content_type string, text_encoding string, uploaded_at timestamp_ltz, content binary""",
    "raw_workflow_data": """
        row_id bigint, id bigint, timestamp string, value string, type string, raw_json string,
        run_id bigint, loaded_at timestamp_ltz""",
    "shop_orders": """
        order_id bigint, order_datetime timestamp_ntz, category string, sales decimal(18,2)""",
    "scraped_lines": """
        line_id bigint, read_at timestamp_ltz, host string, scrape_job string, file_path string,
        container_meta struct<name: string, service: string, project: string>, line string""",
    "log_entries": """
        entry_id bigint, event_time timestamp_ltz, host string, job string, service string,
        level string, component string, logger string, line string, received_at timestamp_ltz""",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{folder}/{name}.parquet"


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the input tables present in a folder."""
    return [
        name for name in SCHEMAS if Location(spark, table_path(folder, name)).exists()
    ]


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table from a folder using its declared schema.

    Set ``spread`` to repartition a small table across all cores before expensive per-row work.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def register_tables(
    spark: SparkSession, folder: str, *names: str, spread: bool = False
) -> None:
    """Register input tables as temporary views of the same name for SQL queries and models."""
    for name in names:
        read_table(spark, folder, name, spread).createOrReplaceTempView(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the session catalog."""
    return spark.table(name)
