"""Plans for end-to-end workflows, from source to destinations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.database import Database, read_database, write_database
from millrace.folders import Location
from millrace.jobs import registered, workflows
from millrace.jobs.full_flow import run_elt_pipeline
from millrace.jobs.models import SOURCE, SUMMARY, asset_project
from millrace.jobs.settings import Workflow
from millrace.operators.cleaning import CLEANED_COLUMNS
from millrace.operators.models import SUMMARY_COLUMNS
from millrace.operators.rows import union_all
from millrace.scratch import new_scratch_path, create_temp_dir
from millrace.sinks.destinations import FileDestination, TableDestination
from millrace.sinks.warehouse import Warehouse
from millrace.sources import replay
from millrace.sources.configured import (
    BY_SUBFOLDER,
    DatabaseSource,
    FileSource,
    ResponseSource,
    Source,
    read_source,
)
from millrace.sources.tables import read_table, register_tables, table_path

# The processed_at timestamp that the template workflows add to every record.
TEMPLATE_TIMESTAMP = datetime(2023, 1, 1, tzinfo=UTC)

CSV_FIELDS = ("id", "timestamp", "value", "type", "is_valid", "name")
CSV_SCHEMA = ", ".join(f"{name} string" for name in CSV_FIELDS)

DATABASE_URL_KEY = "spark.millrace.database.url"


def api_workflow_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean stored API responses, then load the records into a table and a directory."""
    loaded_df = clean_and_load(
        spark, ResponseSource(table_path(data_dir, "api_responses"))
    )
    return loaded_df.select("response_id", "position", *CLEANED_COLUMNS)


def json_file_workflow_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON files from a landing directory using each file's encoding, then clean and load the records."""
    loaded_df = clean_and_load(
        spark, _stage_file_source(spark, data_dir, "application/json", "json")
    )
    return loaded_df.select(
        replay.extract_upload_id("file").alias("upload_id"),
        "position",
        *CLEANED_COLUMNS,
    )


def csv_workflow_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files, add ``processed_at``, append the records to a table and write a Parquet backup."""
    source = _stage_file_source(spark, data_dir, "text/csv", "csv", CSV_SCHEMA)
    warehouse = Warehouse.in_scratch(spark, "csv_load")
    destinations = [
        TableDestination("processed_data"),
        FileDestination(new_scratch_path(spark, "backup")),
    ]
    workflow = Workflow(
        "csv_load", source, destinations, clean=False, processed_at=TEMPLATE_TIMESTAMP
    )
    workflows.run_pipeline(warehouse, workflow)
    upload_id = replay.extract_upload_id("file").alias("upload_id")
    return warehouse.read("processed_data").select(
        upload_id, *CSV_FIELDS, "processed_at"
    )


def csv_clean_workflow_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files, drop invalid records, then normalize and load the rest into a table and a directory."""
    loaded_df = clean_and_load(
        spark, _stage_file_source(spark, data_dir, "text/csv", "csv", CSV_SCHEMA)
    )
    return loaded_df.select(
        replay.extract_upload_id("file").alias("upload_id"),
        "id",
        "id_text",
        *CLEANED_COLUMNS[1:],
    )


def database_workflow_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a query result, add ``processed_at`` and overwrite a table in the same database."""
    database = _get_orders_database(spark)
    write_database(
        read_table(spark, data_dir, "shop_orders"), database, "shop_orders", "fail"
    )
    source = DatabaseSource(
        database, "SELECT * FROM shop_orders", split_by='"order_id"'
    )
    destinations = [
        TableDestination("processed_data", "replace", database=database),
        FileDestination(new_scratch_path(spark, "backup"), "replace"),
    ]
    workflow = Workflow(
        "orders_load",
        source,
        destinations,
        clean=False,
        processed_at=TEMPLATE_TIMESTAMP,
    )
    workflows.run_pipeline(Warehouse.in_scratch(spark, "orders_load"), workflow)
    result_query = "SELECT * FROM processed_data"
    return read_database(
        spark, database, result_query, source.split_by, "processed_at timestamp_ltz"
    )


def run_configured_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every registered workflow against its own source and report row counts for each stage."""
    uploads_df = read_table(spark, data_dir, "object_uploads", spread=True)
    report_df = registered.run_registered_workflows(
        Warehouse.in_scratch(spark, "registered"),
        read_table(spark, data_dir, "workflows"),
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "api_responses", spread=True),
        replay.filter_landed_uploads(uploads_df, "application/json"),
    )
    return report_df.drop("source_type")


def configured_stages_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each run's batch with its workflow's cleaning and enrichment stages."""
    records_df = registered.run_configured_stages(
        Warehouse.in_scratch(spark, "stages"),
        read_table(spark, data_dir, "raw_workflow_data"),
        read_table(spark, data_dir, "workflow_runs"),
        read_table(spark, data_dir, "workflows"),
    )
    return records_df.select(
        "row_id",
        "run_id",
        "workflow_id",
        "id",
        "processed_at",
        "stamped",
        "stage_names",
    )


def asset_split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw and timestamped records, then split them by type into two output tables."""
    register_tables(spark, data_dir, SOURCE)
    project = asset_project(
        Warehouse.in_scratch(spark, "assets"), at=TEMPLATE_TIMESTAMP
    )
    project.build()
    output_columns = ("id", "timestamp", "value", "type", "processed_at")
    return union_all(
        project.read(table).select(
            "row_id", lit(table).alias("output_table"), *output_columns
        )
        for table in ("output_table_1", "output_table_2")
    )


def extract_load_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract from APIs and files, clean and load, then build and test the models on the result."""
    sources = {
        "api": ResponseSource(table_path(data_dir, "api_responses")),
        "files": _stage_file_source(spark, data_dir, "application/json", "json"),
    }
    warehouse = Warehouse.in_scratch(spark, "full_flow")
    run_elt_pipeline(warehouse, sources)
    return warehouse.read(SUMMARY).select(*SUMMARY_COLUMNS)


def source_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all three sources and count the documents and records that would be dropped, by reason."""
    sources = {
        "api": ResponseSource(table_path(data_dir, "api_responses")),
        "json": _stage_file_source(spark, data_dir, "application/json", "json"),
        "csv": _stage_file_source(spark, data_dir, "text/csv", "csv", CSV_SCHEMA),
    }

    def count_losses(source_name: str) -> DataFrame:
        extract = read_source(spark, sources[source_name])
        counts_df = (
            extract.cleaned() if extract.free_form else extract
        ).counts_by_problem()
        return counts_df.select(lit(source_name).alias("source"), "*")

    return union_all(map(count_losses, sources))


def clean_and_load(spark: SparkSession, source: Source) -> DataFrame:
    """Clean a source's records, load them into a new table and directory, and return the table."""
    warehouse = Warehouse.in_scratch(spark, "example")
    table = "example_processed_data"
    destinations = [
        TableDestination(table),
        FileDestination(new_scratch_path(spark, "output")),
    ]
    workflows.run_pipeline(warehouse, Workflow("example", source, destinations))
    return warehouse.read(table)


def _stage_file_source(
    spark: SparkSession,
    data_dir: str,
    content_type: str,
    file_format: str,
    schema: str | None = None,
) -> FileSource:
    uploads_df = read_table(spark, data_dir, "object_uploads", spread=True)
    landing_dir = create_temp_dir(spark, "landing")
    replay.replay_as_files(
        replay.filter_landed_uploads(uploads_df, content_type), landing_dir, file_format
    )
    return FileSource(landing_dir, file_format, BY_SUBFOLDER, schema=schema)


def _get_orders_database(spark: SparkSession) -> Database:
    """Return the database configured on the session (expected to be empty), or a new embedded one.

    An embedded database does not listen on a port, so only tasks in this process can access it.
    """
    if url := spark.conf.get(DATABASE_URL_KEY, None):
        return Database(url)
    scheme, _, database_dir = (
        Location(spark, new_scratch_path(spark, "database")).qualified().partition(":")
    )
    if spark.sparkContext.master.partition("[")[0] != "local" or scheme != "file":
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {DATABASE_URL_KEY}"
        )
    Location(spark, f"file:{database_dir}").make_folder()
    spark._jvm.System.setProperty(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    return Database(f"jdbc:derby:{database_dir}/orders;create=true")
