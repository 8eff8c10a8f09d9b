"""Run all registered workflows in a single pass, each using its own configuration row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from millrace.operators import envelopes
from millrace.operators.extracts import Extract
from millrace.operators.rows import union_all
from millrace.operators.stages import (
    DEFAULT_SOURCE_TYPE,
    apply_stage_plans,
    stage_plans,
)
from millrace.scratch import materialize, staged
from millrace.session import run_concurrently
from millrace.sinks.files import rebalance_partitions
from millrace.sinks.warehouse import Warehouse

API, FILE = "api", "file"


def run_registered_workflows(
    warehouse: Warehouse,
    workflows: DataFrame,
    runs: DataFrame,
    responses: DataFrame,
    files: DataFrame,
    name: str | None = None,
) -> DataFrame:
    """Run all registered workflows, or the one with the given name, in a single pass.

    Each workflow reads the API responses or JSON files for its runs, depending on its source type.
    Other source types are skipped. Cleaned records are appended to ``workflow_records``, partitioned by
    workflow, and rejected records to ``workflow_rejects``. Returns the stored ``workflow_report``.
    """
    if name is not None:
        workflows = workflows.filter(col("workflow_name") == name)
        if workflows.isEmpty():
            raise LookupError(f"No workflow is registered as {name!r}")
    selected_workflows = workflows.select("workflow_id", "source_type").fillna(
        DEFAULT_SOURCE_TYPE
    )
    workflow_runs = materialize(
        runs.select("run_id", "workflow_id").join(selected_workflows, "workflow_id")
    )
    documents = _union_source_documents(responses, files).join(
        workflow_runs, ["run_id", "source_type"]
    )
    unwrapped_df = envelopes.unwrap_envelope(documents)
    extract = Extract.of_records(
        unwrapped_df, "workflow_id", "run_id", "document_id"
    ).cleaned()

    with staged(extract.rows) as staged_df:
        batch = extract.with_rows(staged_df)
        records = rebalance_partitions(batch.accepted(), "workflow_id")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(
                "workflow_records", records, "append", "workflow_id"
            ),
            lambda: warehouse.write("workflow_rejects", batch.rejects(), "append"),
            lambda: warehouse.write(
                "workflow_report", _build_workflow_report(selected_workflows, batch)
            ),
        )
    return warehouse.read("workflow_report")


def _union_source_documents(responses: DataFrame, files: DataFrame) -> DataFrame:
    successful_responses = responses.filter(
        col("status_code") < envelopes.FIRST_ERROR_STATUS
    )
    sources = [
        (API, "response_id", envelopes.response_documents(successful_responses)),
        (FILE, "upload_id", envelopes.file_documents(files, col("text_encoding"))),
    ]
    common_columns = ("run_id", "body", "problem")
    documents = union_all(
        df.select(lit(source_type), id_column, *common_columns)
        for source_type, id_column, df in sources
    )
    return documents.toDF("source_type", "document_id", *common_columns)


def _build_workflow_report(workflows: DataFrame, batch: Extract) -> DataFrame:
    document_count = count_if(zeroifnull("position") == 0)
    counts = batch.stage_row_counts(["workflow_id"], document_count.alias("documents"))
    report = workflows.join(counts, "workflow_id", "left").select(
        "workflow_id",
        "source_type",
        when(col("source_type").isin(API, FILE), "ran")
        .otherwise("skipped")
        .alias("status"),
        "documents",
        col("unreadable").alias("bad_documents"),
        "extracted",
        col("transformed").alias("loaded"),
        col("rejected").alias("dropped"),
    )
    return report.fillna(0)


def run_configured_stages(
    warehouse: Warehouse, raw_df: DataFrame, runs: DataFrame, workflows: DataFrame
) -> DataFrame:
    """Apply each workflow's configured stages to the raw batches from its runs.

    Writes and returns ``transformed_records``, and writes one row per batch to ``batch_metadata``.
    """
    with staged(stage_plans(runs, workflows)) as plans:
        warehouse.write("transformed_records", apply_stage_plans(raw_df, plans))
    records = warehouse.read("transformed_records")
    batches = records.groupBy("run_id", "workflow_id", "source_type", "stage_names")
    warehouse.write("batch_metadata", batches.agg(count("*").alias("record_count")))
    return records
