"""End-to-end ELT pipeline: load the sources, then build and test the daily summary."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql.functions import lit, struct, to_json

from millrace.jobs.models import MODEL_TESTS, DataTestReport, summary_project
from millrace.operators.extracts import Extract
from millrace.operators.models import stage_cleaned_records
from millrace.scratch import staged
from millrace.session import run_concurrently
from millrace.sinks.warehouse import Warehouse
from millrace.sources.configured import Source, read_source

LOADED, REJECTS = "loaded_records", "load_rejects"


@dataclass(frozen=True)
class PipelineReport:
    """Loaded and rejected row counts, row counts per built model, and data test results."""

    loaded: int
    set_aside: int
    models: dict[str, int]
    tests: DataTestReport


def run_elt_pipeline(
    warehouse: Warehouse, sources: Mapping[str, Source]
) -> PipelineReport:
    """Append the cleaned records from all sources to one table, then build and test the models.

    All sources are loaded in a single write before the models are built, so the models never
    reflect a partial load.
    """
    processed_at = datetime.now(UTC)

    def extract_and_clean(name: str) -> Extract:
        extract = read_source(warehouse.spark, sources[name]).cleaned(processed_at)
        origin = to_json(struct(lit(name).alias("source"), *extract.origin))
        return Extract(
            extract.rows.withColumn("origin", origin).drop(*extract.origin), ("origin",)
        )

    combined = reduce(Extract.union, map(extract_and_clean, sources))
    with staged(combined.rows) as staged_df:
        batch = combined.with_rows(staged_df)
        loaded_count, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(LOADED, batch.accepted(), "append"),
            lambda: warehouse.write(REJECTS, batch.rejects(), "append"),
        )
    project = summary_project(
        warehouse, warehouse.sql_name(LOADED), stage_cleaned_records, MODEL_TESTS
    )
    return PipelineReport(loaded_count, rejected_count, project.build(), project.test())
