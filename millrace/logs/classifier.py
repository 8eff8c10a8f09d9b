"""Predict log levels for unlabeled lines with a classifier trained on the application's labeled messages."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)

from millrace.functions.log_text import normalize_digits
from millrace.logs.parsing import with_message
from millrace.scratch import materialize

LEVELS = ("debug", "info", "warning", "error")
WORD_FEATURES = 2**16
MIN_SHAPE_EXAMPLES = 10


@dataclass(frozen=True)
class LogLevelClassifier:
    """Log level classifier that combines a lookup table with a naive Bayes fallback.

    A message with a frequently seen shape (its digit-normalized text) gets that shape's most common
    level. Other messages are classified by naive Bayes over hashed words, so the model size is
    independent of the vocabulary size.
    """

    levels: list[str]
    known_shapes: DataFrame
    word_model: NaiveBayesModel

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``predicted_level`` and ``confidence``, based only on ``text_col``."""
        normalized_df = df.withColumn("shape", normalize_digits(col(text_col)))
        word_predictions = self.word_model.transform(
            _add_features(normalized_df)
        ).select(
            *normalized_df.columns,
            lit(self.levels)[col("prediction").cast("int")].alias("word_level"),
            array_max(vector_to_array(col("probability"))).alias("word_confidence"),
        )
        return word_predictions.join(self.known_shapes, "shape", "left").select(
            *df.columns,
            coalesce("shape_level", "word_level").alias("predicted_level"),
            coalesce("shape_confidence", "word_confidence").alias("confidence"),
        )


def train_classifier(examples: DataFrame) -> LogLevelClassifier | None:
    """Fit a classifier on rows of ``message`` and ``level``, or return None if the input is empty."""
    shape = normalize_digits(col("message")).alias("shape")
    counts = materialize(
        examples.groupBy(shape, "level").agg(count("*").alias("weight"))
    )
    levels = sorted(counts.agg(collect_set("level")).first()[0])
    if not levels:
        return None
    known_shapes = (
        counts.groupBy("shape")
        .agg(
            max_by("level", struct("weight", "level")).alias("shape_level"),
            (F.max("weight") / F.sum("weight")).alias("shape_confidence"),
            F.sum("weight").alias("examples"),
        )
        .filter(col("examples") >= MIN_SHAPE_EXAMPLES)
    )
    label = array_position(lit(levels), col("level")) - 1
    word_model = NaiveBayes(weightCol="weight").fit(
        _add_features(counts.withColumn("label", label))
    )
    return LogLevelClassifier(levels, materialize(known_shapes), word_model)


def _add_features(normalized_df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("shape"), lit(r"(?<![\p{L}0])\p{L}++(?!0)"), 0)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES
    )
    return hashing_tf.transform(normalized_df.withColumn("words", words))


def extract_labeled_messages(entries: DataFrame) -> DataFrame:
    """Extract deduplicated training examples from the JSON entries with a standard log level."""
    labeled_entries = with_message(entries.filter(col("level").isin(*LEVELS)))
    return (
        labeled_entries.select("entry_id", "message", "level")
        .dropna(subset="message")
        .distinct()
    )


def classify_plain_lines(entries: DataFrame) -> DataFrame:
    """Train on the labeled entries and predict a level for each unlabeled plain-text line."""
    classifier = train_classifier(extract_labeled_messages(entries))
    if classifier is None:
        schema = "entry_id bigint, predicted_level string, confidence double"
        return entries.sparkSession.createDataFrame([], schema)
    plain_entries = entries.filter(col("level").isNull() & ~col("line").startswith("{"))
    return (
        classifier.predict(plain_entries.select("entry_id", "line"), "line")
        .drop("line")
        .distinct()
    )
