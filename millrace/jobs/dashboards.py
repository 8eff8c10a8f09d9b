"""Refresh the tables that back the dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from millrace.functions.times import HOUR
from millrace.jobs.models import SUMMARY
from millrace.logs import metrics
from millrace.logs.selection import (
    APPLICATION_MATCHER,
    ERROR_MATCHER,
    ERROR_OR_WARNING_MATCHER,
    Matcher,
    TimeRange,
    get_latest_logs,
    select_logs,
)
from millrace.operators import reports
from millrace.operators.cleaning import validate_rows
from millrace.operators.rows import distinct_values, union_all
from millrace.operators.sales import Selection, monthly_sales
from millrace.session import run_concurrently
from millrace.sinks.warehouse import Warehouse


def _write_all(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        warehouse.spark, *[partial(warehouse.write, *table) for table in tables.items()]
    )


def refresh_workflow_dashboard(warehouse: Warehouse) -> None:
    """Write ``workflow_kpis``, ``workflow_trend`` and ``workflow_types`` from the summary table."""
    summary_df = warehouse.read(SUMMARY)
    _write_all(
        warehouse,
        {
            "workflow_kpis": reports.compute_summary_kpis(summary_df),
            "workflow_trend": reports.paginate_summaries(summary_df),
            "workflow_types": reports.compute_type_breakdown(summary_df),
        },
    )


def refresh_success_dashboard(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Write the daily ``success_metrics``, then derive ``success_kpis`` from them."""
    warehouse.write(
        "success_metrics", reports.compute_daily_success_rate(validate_rows(raw_df))
    )
    warehouse.write(
        "success_kpis", reports.success_kpis(warehouse.read("success_metrics"))
    )


def refresh_sales_dashboard(
    warehouse: Warehouse, orders: DataFrame, sales_filter: Selection = Selection()
) -> None:
    """Snapshot ``orders``, then write ``category_choices`` and ``monthly_sales`` from the snapshot."""
    warehouse.write("orders", orders)
    snapshot_df = warehouse.read("orders")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            "category_choices", distinct_values(snapshot_df, "category")
        ),
        lambda: warehouse.write(
            "monthly_sales",
            monthly_sales(snapshot_df, [sales_filter]).drop("selection"),
        ),
    )


@dataclass(frozen=True)
class Panel:
    """A panel with one time series per ``label`` value, or a single series if no label is set.

    ``kind`` is ``rate``, ``count`` or ``top`` (the five highest counts).
    """

    name: str
    kind: str
    label: str | None = None
    matchers: Sequence[Matcher] = ()


@dataclass(frozen=True)
class LogDashboard:
    """A log dashboard definition: its scope filter, time series panels and raw log panels."""

    name: str
    scope: Matcher
    panels: Sequence[Panel]
    line_panels: Mapping[str, Sequence[Matcher]]

    def line_matchers(self) -> dict[str, list[Matcher]]:
        """Return the matchers for each raw log panel, including the dashboard scope."""
        return {
            name: [self.scope, *matchers] for name, matchers in self.line_panels.items()
        }

    def counting_panels(self) -> list[Panel]:
        """Return the non-rate panels, which display a single value per series."""
        return [panel for panel in self.panels if panel.kind != "rate"]


APPLICATION_DASHBOARD = LogDashboard(
    "application",
    APPLICATION_MATCHER,
    [
        Panel("rate_by_level", "rate", "level"),
        Panel("rate_by_component", "rate", "component"),
        Panel("top_components", "top", "component"),
        Panel("top_loggers", "top", "logger"),
        Panel("errors", "count", matchers=[ERROR_MATCHER]),
    ],
    {"all": [], "problems": [ERROR_OR_WARNING_MATCHER]},
)

CLI_DASHBOARD = LogDashboard(
    "cli",
    Matcher("component", "=", "cli"),
    [Panel("rate_by_level", "rate", "level"), Panel("top_loggers", "top", "logger")],
    {"cli": [], "cli_errors": [ERROR_MATCHER]},
)


def panel_series(
    entries: DataFrame, panels: Sequence[Panel], step: timedelta = HOUR
) -> DataFrame:
    """Return the time series for all panels as ``panel``, ``step_end``, ``label`` and ``value``.

    Entries are pre-aggregated once by all referenced labels, and each panel rolls up those counts.
    """
    labels = {panel.label for panel in panels if panel.label}
    labels |= {matcher.label for panel in panels for matcher in panel.matchers}
    base_counts = metrics.count_over_time(entries, sorted(labels), step)

    def build_series(panel: Panel) -> DataFrame:
        label = col(panel.label) if panel.label else lit(None).cast("string")
        counts = metrics.sum_by(
            select_logs(base_counts, panel.matchers).withColumn("label", label),
            ["label"],
        )
        if panel.kind == "top":
            counts = metrics.topk_per_step(counts, "label")
        value = col("rate" if panel.kind == "rate" else "entries").cast("double")
        return metrics.add_log_rate(counts, step).select(
            lit(panel.name).alias("panel"), "step_end", "label", value.alias("value")
        )

    return union_all(map(build_series, panels))


def latest_points(series: DataFrame) -> DataFrame:
    """Return the latest count for each panel and label as ``entries``."""
    counts = series.withColumn("entries", col("value").cast("long"))
    return metrics.get_last_non_null(counts, ["panel", "label"], "entries")


def refresh_log_dashboard(
    warehouse: Warehouse,
    entries: DataFrame,
    dashboard: LogDashboard,
    step: timedelta = HOUR,
    time_range: TimeRange | None = None,
) -> None:
    """Write ``<name>_series``, ``<name>_latest`` (latest counts) and ``<name>_lines`` (latest logs)."""
    entries, name = select_logs(entries, [dashboard.scope], time_range), dashboard.name

    def write_series() -> None:
        warehouse.write(f"{name}_series", panel_series(entries, dashboard.panels, step))
        is_count_panel = col("panel").isin(
            [panel.name for panel in dashboard.counting_panels()]
        )
        warehouse.write(
            f"{name}_latest",
            latest_points(warehouse.read(f"{name}_series").filter(is_count_panel)),
        )

    def write_lines() -> None:
        warehouse.write(
            f"{name}_lines", get_latest_logs(entries, dashboard.line_panels)
        )

    run_concurrently(warehouse.spark, write_series, write_lines)
