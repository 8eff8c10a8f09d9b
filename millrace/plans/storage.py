"""Plans for ad hoc SQL, table mutations, exports and object store operations."""

from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    trim,
    year,
)

from millrace import object_store, statements
from millrace.functions.numbers import finite_decimal
from millrace.functions.times import timestamp_literal, utc_date
from millrace.jobs import upkeep
from millrace.jobs.intake import upload_objects
from millrace.jobs.migrations import Migration, migrate
from millrace.operators.rows import union_all
from millrace.scratch import new_scratch_path
from millrace.session import run_concurrently
from millrace.sinks import mutations
from millrace.sinks.files import write_parquet
from millrace.sinks.rules import SAVE_MODES, TableExistsError
from millrace.sinks.warehouse import Warehouse
from millrace.sources.files import read_parquet
from millrace.sources.tables import SCHEMAS, read_table, register_tables

SECOND_LOAD_TIME = datetime(2024, 3, 4, tzinfo=UTC)
RETENTION_RUN_TIME = datetime(2024, 3, 18, tzinfo=UTC)

RECORDS_PER_TEAM = """
    SELECT workflow.owner_team,
           count(*) AS records,
           count(DISTINCT landed.run_id) AS runs,
           count(DISTINCT landed.id) AS distinct_ids,
           max(landed.loaded_at) AS last_loaded_at
    FROM raw_workflow_data landed
    JOIN (workflow_runs run JOIN workflows workflow USING (workflow_id)) USING (run_id)
    WHERE landed.type = :record_type AND run.status = :run_status
    GROUP BY workflow.owner_team
"""

ORDERS_BY_SIZE = """
    SELECT order_id, order_datetime, category, sales
    FROM shop_orders
    WHERE category = ?
    ORDER BY sales DESC NULLS LAST, order_datetime NULLS LAST, order_id
"""


def parameterized_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's records from successful runs using a parameterized query."""
    register_tables(spark, data_dir, "raw_workflow_data", "workflow_runs", "workflows")
    parameters = {"record_type": "type1", "run_status": "success"}
    return statements.sql_query(spark, RECORDS_PER_TEAM, parameters)


def sql_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a category's largest order, if any, by taking the first row of a SQL query."""
    register_tables(spark, data_dir, "shop_orders")
    return statements.sql_first_row(spark, ORDERS_BY_SIZE, ["Maps & Charts"])


def sql_create_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a ledger table and populate it with parameterized INSERT statements."""
    register_tables(spark, data_dir, "shop_orders")
    warehouse = Warehouse.in_scratch(spark, "ledger")
    ledger = warehouse.sql_name("ledger")
    execute = warehouse.execute
    execute(
        f"CREATE TABLE {ledger} ({SCHEMAS['shop_orders']}, kind string) USING parquet"
    )
    execute(
        f"INSERT INTO {ledger} SELECT *, 'sale' FROM shop_orders WHERE sales >= ?", [0]
    )
    execute(
        f"INSERT INTO {ledger} SELECT *, 'refund' FROM shop_orders WHERE sales < ?", [0]
    )
    adjustment = [-1, None, "Owner's adjustment", Decimal("0.00"), "manual"]
    execute(f"INSERT INTO {ledger} VALUES (?, ?, ?, ?, ?)", adjustment)
    return warehouse.read("ledger")


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the known record types in a stored copy of the landing table."""
    warehouse = Warehouse.in_scratch(spark, "update")
    raw_df = read_table(spark, data_dir, "raw_workflow_data")
    new_columns = {
        "previous_type": lit(None).cast("string"),
        "load_date": utc_date("loaded_at"),
    }
    warehouse.write(
        "records", raw_df.withColumns(new_columns), partition_by="load_date"
    )
    original_type = col("type")
    normalized_type = lower(trim("type"))
    needs_update = normalized_type.isin("type1", "type2") & (
        original_type != normalized_type
    )
    mutations.update_rows(
        warehouse,
        "records",
        needs_update,
        {"type": normalized_type, "previous_type": original_type},
    )
    return warehouse.read("records").select(
        "row_id", "id", "timestamp", "value", "type", "previous_type"
    )


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete refunds and zero-value orders from a stored copy of the orders table."""
    warehouse = Warehouse.in_scratch(spark, "delete")
    orders_df = read_table(spark, data_dir, "shop_orders")
    warehouse.write(
        "orders",
        orders_df.withColumn("year", year("order_datetime")),
        partition_by="year",
    )
    mutations.delete_rows(warehouse, "orders", col("sales") <= 0)
    return warehouse.read("orders").drop("year")


def sql_update_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a stored copy of the orders table with parameterized SQL updates and deletes."""
    warehouse = Warehouse.in_scratch(spark, "corrections")
    warehouse.write("orders", read_table(spark, data_dir, "shop_orders"))
    update, delete = (
        partial(mutation, warehouse, "orders")
        for mutation in (mutations.update_rows, mutations.delete_rows)
    )
    spellings = {"proper": "Tin Toys", "lower": "tin toys", "upper": "TIN TOYS"}
    update("category IN (:lower, :upper)", {"category": ":proper"}, spellings)
    delete("category = ? AND sales < ?", ["Tin Toys", 0])
    delete("category = ?", ["x' OR '1'='1"])
    update("sales IS NULL", {"sales": "0"})
    return warehouse.read("orders")


def warehouse_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load date and numeric value columns to a copy of the landing table over two migration runs."""
    warehouse = Warehouse.in_scratch(spark, "migration")
    warehouse.write("records", read_table(spark, data_dir, "raw_workflow_data"))
    migrations = [
        Migration(
            1,
            "add load_date",
            lambda df: df.withColumn("load_date", utc_date("loaded_at")),
        ),
        Migration(
            2,
            "rename value to value_raw",
            lambda df: df.withColumnRenamed("value", "value_raw"),
        ),
        Migration(
            3,
            "add a numeric value",
            lambda df: df.withColumn("value", finite_decimal(col("value_raw"))),
        ),
    ]
    for available_migrations in (migrations[:2], migrations):
        migrate(warehouse, "records", available_migrations)
    return warehouse.read("records")


def record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records in two loads, keeping the latest record for each id."""
    warehouse = Warehouse.in_scratch(spark, "upsert")
    raw_df = read_table(spark, data_dir, "raw_workflow_data")
    in_first_load = col("loaded_at") < timestamp_literal(SECOND_LOAD_TIME)
    columns = ("id", "row_id", "timestamp", "value", "type", "run_id", "loaded_at")
    for load_filter in (in_first_load, ~in_first_load):
        upkeep.merge_records(warehouse, raw_df.filter(load_filter).select(*columns))
    return warehouse.read(upkeep.CURRENT_RECORDS).select(*columns)


def table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each write mode, load two batches of orders into one table and summarize the result."""
    warehouse = Warehouse.in_scratch(spark, "rules")
    orders_df = read_table(spark, data_dir, "shop_orders")
    in_first_batch = col("order_datetime") < lit("2021-01-01").cast("timestamp_ntz")

    def load_twice(mode: str) -> DataFrame:
        table, write_rejected = f"orders_{mode}", False
        warehouse.write(table, orders_df.filter(in_first_batch), mode)
        try:
            warehouse.write(
                table, orders_df.filter(~in_first_batch.eqNullSafe(True)), mode
            )
        except TableExistsError:
            write_rejected = True
        return warehouse.read(table).select(
            lit(mode).alias("if_exists"),
            lit(write_rejected).alias("refused"),
            count("*").alias("row_count"),
            F.sum("sales").alias("sales_total"),
        )

    return union_all(
        run_concurrently(spark, *[partial(load_twice, mode) for mode in SAVE_MODES])
    )


def parquet_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landing table as Parquet partitioned by date, then read it back as a source."""
    raw_df = read_table(spark, data_dir, "raw_workflow_data")
    export_path = new_scratch_path(spark, "export")
    write_parquet(
        raw_df.withColumn("load_date", utc_date("loaded_at")),
        export_path,
        "replace",
        "load_date",
    )
    return read_parquet(
        spark, export_path, SCHEMAS["raw_workflow_data"] + ", load_date date"
    )


def log_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive log entries older than two weeks, then report entry and byte counts by storage tier and date."""
    warehouse = Warehouse.in_scratch(spark, "retention")
    upkeep.store_logs(
        warehouse, read_table(spark, data_dir, "log_entries"), upkeep.DAILY
    )
    upkeep.archive_expired_logs(warehouse, RETENTION_RUN_TIME)
    tables_by_tier = {"live": upkeep.LIVE_LOGS, "archive": upkeep.ARCHIVED_LOGS}
    entries_df = union_all(
        warehouse.read(table).withColumn("place", lit(tier))
        for tier, table in tables_by_tier.items()
    )
    return entries_df.groupBy("place", "date").agg(
        count("*").alias("entries"), F.sum(octet_length("line")).alias("line_bytes")
    )


def object_store_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all files by bucket and key, then read them back and compute their sizes and checksums."""
    return object_store.read_objects(
        spark, _create_populated_store(spark, data_dir)
    ).select(
        "bucket_name",
        "object_name",
        "content_type",
        length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing bucket's keys with the ``incoming`` prefix directly from the object store."""
    return object_store.list_objects(
        spark, _create_populated_store(spark, data_dir), "landing", "incoming"
    )


def _create_populated_store(spark: SparkSession, data_dir: str) -> str:
    uploads_df = read_table(spark, data_dir, "object_uploads")
    store_path = new_scratch_path(spark, "objects")
    upload_objects(Warehouse.in_scratch(spark, "uploads"), uploads_df, store_path)
    return store_path
