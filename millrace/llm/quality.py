"""Document quality filtering: two fixed rules, then an isolation forest over the rule statistics.

The forest is trained on the statistics of good documents, so it also detects unlabelled kinds of
low-quality text. Labels select the training examples and tune the threshold. Texts are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, coalesce, col, lit

from millrace.llm.isolation_forest import IsolationForest
from millrace.llm.rule_statistics import STATISTICS, count_statistics
from millrace.llm.tables import sample_rows, store
from millrace.llm.texts import add_text_columns

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The forest's features are these counts as per-word rates. Rates are smoothed towards the average,
# so that short texts do not look anomalous from sampling noise alone.
_RATES = [name for name in STATISTICS if name != "n_words"]
_SMOOTHING_WORDS = 50
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
_SCORE_BINS = 1000
_BATCH_ROWS = 512


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest, the average per-word rates of good documents, and the maximum accepted anomaly score."""

    forest: IsolationForest
    usual_rates: Mapping[str, float]
    threshold: float = 1.0

    def score_counts(self, counts: pa.Table) -> np.ndarray:
        """Return the anomaly score for each row of statistics."""
        features = _build_feature_matrix(counts, self.usual_rates)
        batches = np.split(features, range(_BATCH_ROWS, len(features), _BATCH_ROWS))
        return np.concatenate([self.forest.anomaly_scores(batch) for batch in batches])

    def anomaly_score(self) -> Column:
        """Return an anomaly score expression over the columns added by :func:`add_quality_statistics`."""

        def score(*counts: pa.Array) -> pa.Array:
            return pa.array(self.score_counts(pa.table(list(counts), list(STATISTICS))))

        return arrow_udf(score, "double").asNondeterministic()(*STATISTICS)


def add_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in :data:`~millrace.llm.rule_statistics.STATISTICS`, computed over the full ``text``.

    All counts are 0 for a null or empty text. Duplicate rows are preserved, and existing columns with
    the same names are replaced.
    """

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        counts = count_statistics(texts)
        return [counts[name] for name in STATISTICS]

    return add_text_columns(docs, "text", compute_counts, _STATISTICS_SCHEMA)


def fails_base_rules() -> Column:
    """Return a predicate on the quality statistics that flags documents too short or repetitive to be worth scoring."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    tree_rows: int = 256,
    max_rows: int = 20_000,
    false_reject_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to document statistics and ``labels`` (``doc_id``, and ``quality``: 1 good, 0 bad).

    The forest is trained on at most ``max_rows`` good documents that pass the base rules. The threshold
    minimizes misclassification cost over all labelled documents that pass them, where accepting a bad
    one costs 1; ties resolve to the middle threshold. Null labels are ignored and conflicting labels
    count as good. Unless both classes are present, the model accepts everything.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    labelled = store(
        doc_stats.select("doc_id", *STATISTICS)
        .filter(~fails_base_rules())
        .join(doc_labels, "doc_id")
    )
    good_docs = labelled.filter("good")
    rate_columns = [
        coalesce(F.sum(name) / F.sum("n_words"), lit(0.0)).alias(name)
        for name in _RATES
    ]
    rates = good_docs.agg(*rate_columns).first().asDict()
    sample = (
        sample_rows(good_docs, "doc_id", max_rows, seed)
        .orderBy("doc_id", *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    forest = IsolationForest.fit(
        _build_feature_matrix(sample, rates), trees, tree_rows, seed
    )

    score_bin = ceil(QualityModel(forest, rates).anomaly_score() * _SCORE_BINS).alias(
        "bin"
    )
    histogram = np.zeros((2, _SCORE_BINS + 1))
    for is_good, bin_index, count in (
        labelled.select("good", score_bin).groupBy("good", "bin").count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    return QualityModel(
        forest, rates, _find_min_cost_threshold(histogram, false_reject_cost)
    )


def classify_documents(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept``, replacing any existing columns with these names.

    Null and empty texts fail the base rules, and a score equal to the threshold is kept. Rows are
    classified independently, so duplicates get the same result and no id is required.
    """
    return _with_quality_flags(
        doc_stats.withColumn("anomaly_score", model.anomaly_score()), model
    )


def classify_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Combine :func:`add_quality_statistics` and :func:`classify_documents` to use one Python worker per task, not two."""

    def count_and_score(texts: pa.Array) -> list[np.ndarray]:
        counts = count_statistics(texts)
        return [
            *(counts[name] for name in STATISTICS),
            model.score_counts(pa.table(counts)),
        ]

    return _with_quality_flags(
        add_text_columns(
            docs, "text", count_and_score, f"{_STATISTICS_SCHEMA}, anomaly_score double"
        ),
        model,
    )


def _with_quality_flags(scored: DataFrame, model: QualityModel) -> DataFrame:
    is_accepted = ~fails_base_rules() & (col("anomaly_score") <= model.threshold)
    return scored.withColumns({"base_failed": fails_base_rules(), "kept": is_accepted})


def _build_feature_matrix(
    counts: pa.Table, prior_rates: Mapping[str, float]
) -> np.ndarray:
    n_words = counts["n_words"].to_numpy() + _SMOOTHING_WORDS
    return np.column_stack(
        [
            (counts[name].to_numpy() + _SMOOTHING_WORDS * prior_rates[name]) / n_words
            for name in _RATES
        ]
    )


def _find_min_cost_threshold(histogram: np.ndarray, false_reject_cost: float) -> float:
    bad_accepted, good_accepted = histogram.cumsum(axis=1)
    if not bad_accepted[-1] or not good_accepted[-1]:
        return 1.0
    costs = bad_accepted + false_reject_cost * (good_accepted[-1] - good_accepted)
    min_cost_bins = np.flatnonzero(costs == costs.min())
    return int(min_cost_bins[len(min_cost_bins) // 2]) / _SCORE_BINS
