"""Iterative traversal of run lineage and retry graphs, to any depth.

Each iteration is a join whose result is checkpointed to shared storage, so losing an executor costs
at most one iteration. Both sides of the next join are then plain shuffles, which lets Spark split
the skewed partition of a heavily referenced run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from millrace.operators.rows import union_all
from millrace.operators.runs import RUN_ORDER
from millrace.scratch import checkpoint_rows, checkpoint_and_count


def get_lineage_edges(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return distinct edges from ``maker`` (upstream) to ``reader`` (downstream) where both runs exist."""
    edges = inputs.select(
        col("upstream_run_id").alias("maker"), col("run_id").alias("reader")
    )
    edges = edges.distinct()
    for endpoint in edges.columns:
        edges = edges.join(
            runs.select(col("run_id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def find_downstream_runs(
    runs: DataFrame, inputs: DataFrame, is_source: Column
) -> DataFrame:
    """Return the source runs and all downstream runs, with the minimum ``hops`` from a source.

    ``cause_run_id`` is the nearest source, with ties broken by the smallest id. A source is its own cause.
    Each breadth-first iteration expands only the frontier and drops its incoming edges, so no run is written twice.
    """
    cause_run_id = col("cause_run_id")
    is_reached = col("cause_run_id").isNotNull()
    frontier = runs.filter(is_source).select(
        "run_id", col("run_id").alias("cause_run_id")
    )
    edges = get_lineage_edges(runs, inputs)
    levels = []
    reached_count = None
    while reached_count != 0:
        levels.append(
            frontier.select("run_id", lit(len(levels)).alias("hops"), cause_run_id)
        )
        remaining_edges = edges.join(
            frontier.select(col("run_id").alias("reader")), "reader", "left_anti"
        )
        joined = remaining_edges.join(
            frontier.withColumnRenamed("run_id", "maker"), "maker", "left"
        )
        # Collapse traversed edges into one row per downstream run, with a null maker; keep the other edges.
        grouped = joined.groupBy(
            "reader", when(~is_reached, col("maker")).alias("maker")
        )
        state, reached_count = checkpoint_and_count(
            grouped.agg(F.min(cause_run_id).alias("cause_run_id")), is_reached
        )
        frontier = state.filter(is_reached).select(
            col("reader").alias("run_id"), cause_run_id
        )
        edges = state.filter(~is_reached).drop(cause_run_id)
    return union_all(levels)


def assign_backfill_waves(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Topologically sort runs, assigning each the earliest ``wave`` after all of its upstream runs.

    Runs in or downstream of a cycle cannot be ordered: they are marked ``blocked`` and have a null wave.
    Each iteration removes edges whose upstream run has no pending dependencies, until only blocked edges remain.
    """
    is_resolved = col("waits").isNull()
    edges = checkpoint_rows(get_lineage_edges(runs, inputs))
    waves = [runs.select("run_id", lit(0).alias("wave"))]
    resolved_count = None
    while resolved_count != 0:
        # Deduplicating on a struct forces a separate shuffle for the join, so Spark can split a skewed upstream key.
        pending = (
            edges.select(struct("reader").alias("waits"))
            .distinct()
            .withColumn("maker", col("waits.reader"))
        )
        state, resolved_count = checkpoint_and_count(
            edges.join(pending, "maker", "left"), is_resolved
        )
        waves.append(state.filter(is_resolved).select("reader", lit(len(waves))))
        edges = state.filter(~is_resolved).drop("waits")
    waves.append(edges.select("reader", lit(None)))
    is_blocked = bool_or(col("wave").isNull())
    return (
        union_all(waves)
        .groupBy("run_id")
        .agg(
            when(~is_blocked, F.max("wave")).alias("wave"), is_blocked.alias("blocked")
        )
    )


def build_rerun_plan(
    runs: DataFrame, inputs: DataFrame, is_source: Column
) -> DataFrame:
    """Build the minimal backfill plan: the source runs and their downstream runs, assigned to waves."""
    stale_runs = checkpoint_rows(find_downstream_runs(runs, inputs, is_source))
    return stale_runs.select("run_id", "cause_run_id").join(
        assign_backfill_waves(stale_runs, inputs), "run_id"
    )


def resolve_first_attempts(runs: DataFrame) -> DataFrame:
    """Map each retry of an existing run to its ``first_run_id``, or null if the chain has a cycle.

    Uses pointer jumping: each iteration replaces a run's pointer with its target's pointer, so a chain
    of n retries takes about log2(n) iterations.
    """
    ancestor = col("ancestor")
    is_resolved = col("settled")
    retries = runs.select("run_id", col("retry_of").alias("ancestor")).join(
        runs.select(col("run_id").alias("ancestor")), "ancestor", "left_semi"
    )
    pointers, unresolved_count = checkpoint_and_count(
        retries.withColumn("settled", lit(False)), ~is_resolved
    )
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        targets = pointers.select(
            col("run_id").alias("ancestor"),
            struct(ancestor, is_resolved).alias("target"),
        )
        # A target with no pointer of its own is a first attempt.
        updated = (
            pointers.filter(~is_resolved)
            .join(targets, "ancestor", "left")
            .select(
                "run_id",
                coalesce("target.ancestor", ancestor).alias("ancestor"),
                coalesce("target.settled", lit(True)).alias("settled"),
            )
        )
        prev_unresolved_count = unresolved_count
        pointers, unresolved_count = checkpoint_and_count(
            pointers.filter(is_resolved).unionByName(updated), ~is_resolved
        )
    return pointers.select("run_id", when(is_resolved, ancestor).alias("first_run_id"))


def summarize_retry_chains(runs: DataFrame) -> DataFrame:
    """Return one row per retry chain with its attempt count, final status and whether it recovered."""
    retries = resolve_first_attempts(runs).withColumn("is_retry", lit(True))
    is_first_attempt = col("is_retry").isNull()
    chain_id = when(is_first_attempt, col("run_id")).otherwise(col("first_run_id"))
    chains = (
        runs.join(retries, "run_id", "left")
        .groupBy(chain_id.alias("first_run_id"))
        .agg(
            count("*").alias("tries"),
            F.max(struct(*RUN_ORDER, "status")).alias("last"),
            bool_or(is_first_attempt & (col("status") == "failed")).alias(
                "failed_at_first"
            ),
        )
    )
    return chains.dropna(subset="first_run_id").select(
        "first_run_id",
        "tries",
        col("last.run_id").alias("last_run_id"),
        col("last.status").alias("final_status"),
        (col("failed_at_first") & (col("last.status") == "success")).alias("recovered"),
    )
