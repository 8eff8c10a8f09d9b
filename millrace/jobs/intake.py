"""Ingest responses, documents, records and uploads, and quarantine invalid input."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace import object_store
from millrace.functions.json_values import as_integer, member, render
from millrace.operators.cleaning import VALID, validate_rows
from millrace.operators.envelopes import (
    count_records,
    response_documents,
    unwrap_envelope,
)
from millrace.operators.runs import count_errors_per_run
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.warehouse import Warehouse
from millrace.sources.http import RetryPolicy, Transport, fetch, send

log = logging.getLogger(__name__)


def fetch_and_store(
    warehouse: Warehouse,
    requests: DataFrame,
    retry_policy: RetryPolicy = RetryPolicy(),
    transport: Transport = send,
) -> DataFrame:
    """Send all requests and write each outcome and response body to ``fetched_responses``.

    Returns those rows with the body replaced by ``record_count``, which is null for a failed request
    or an invalid document.
    """
    warehouse.write("fetched_responses", fetch(requests, retry_policy, transport))
    return count_records(warehouse.read("fetched_responses"))


def explode_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return one row per record as JSON text, and write document errors to ``bad_documents``."""
    unwrapped_df = materialize(
        unwrap_envelope(response_documents(responses)).select(
            "response_id",
            "position",
            "envelope",
            as_integer(member("record", "id")).alias("id"),
            render("record").alias("record_json"),
            "problem",
        )
    )
    warehouse.write(
        "bad_documents",
        unwrapped_df.select("response_id", "problem").dropna(subset="problem"),
    )
    return unwrapped_df.filter(col("position").isNotNull()).drop("problem")


def quarantine_invalid(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Validate the raw rows once, write them partitioned by ``verdict``, and return the stored rows.

    The ``valid_records`` view exposes the valid rows unchanged, and ``quarantined_records``
    exposes the invalid rows with their verdict. Each view scans only its own partitions.
    """
    warehouse.write("judged_records", validate_rows(raw_df), partition_by="verdict")
    validated_table = warehouse.sql_name("judged_records")
    views = {
        "valid_records": f"SELECT * EXCEPT (verdict) FROM {validated_table} WHERE verdict = '{VALID}'",
        "quarantined_records": f"SELECT * FROM {validated_table} WHERE verdict <> '{VALID}'",
    }
    for view, query in views.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.sql_name(view)} AS {query}"
        )
    return warehouse.read("judged_records")


def flag_runs(
    warehouse: Warehouse, raw_df: DataFrame, runs: DataFrame, workflows: DataFrame
) -> DataFrame:
    """Write and return error counts and thresholds per run, and write flagged runs to ``run_alerts``."""
    warehouse.write(
        "run_errors", count_errors_per_run(validate_rows(raw_df), runs, workflows)
    )
    warehouse.write("run_alerts", warehouse.read("run_errors").filter("alert"))
    return warehouse.read("run_errors")


def upload_objects(
    warehouse: Warehouse, uploads: DataFrame, store_path: str
) -> dict[str, int]:
    """Write valid uploads to the object store and record rejections, with reasons, in ``refused_uploads``."""
    stored_count, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: object_store.write_objects(uploads, store_path),
        lambda: warehouse.write(
            "refused_uploads", object_store.refused_uploads(uploads)
        ),
    )
    log.info("Stored %d objects and refused %d uploads", stored_count, rejected_count)
    return {"stored": stored_count, "refused": rejected_count}
