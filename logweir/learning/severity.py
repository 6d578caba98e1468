"""Predict the severity class from message text, for entries without a recognized level."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from logweir.functions.severity import CLASSES, severity_class
from logweir.functions.text import message_pattern
from logweir.functions.times import as_utc
from logweir.learning.reports import report_model_metrics
from logweir.scratch import materialize_with_metrics

# Fallback prediction when there is no training data: the class of an entry without a severity.
DEFAULT_CLASS = "info"

# Extracts a pattern's distinct unigrams and bigrams. '#' is the placeholder for any number.
_TERMS_SQL = r"""
    SELECT *, array_distinct(concat(words, zip_with(
        words, slice(words, 2, size(words)), (word, next) -> concat_ws(' ', word, next)
    ))) AS terms
    FROM (SELECT *, regexp_extract_all(lower(pattern), r'[\p{L}#]+', 0) AS words FROM __THIS__)
"""


def train(patterns: DataFrame, classes: list[str]) -> PipelineModel:
    """Fit a naive Bayes classifier on ``pattern`` rows with one row-count column per class.

    The model maps ``pattern`` to ``predicted``.
    """
    weighted = patterns.select(
        "pattern", posexplode(array(*classes)).alias("label", "weight")
    )
    class_literals = ", ".join(f"'{name}'" for name in classes)
    index_to_label_sql = (
        f"SELECT *, array({class_literals})[int(prediction)] AS predicted FROM __THIS__"
    )
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=2**16),
        NaiveBayes(weightCol="weight", smoothing=0.01),
        SQLTransformer(statement=index_to_label_sql),
    ]
    return Pipeline(stages=stages).fit(weighted.filter(col("weight") > 0))


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class of each row's ``message``."""
    patterns = df.withColumn("pattern", coalesce(message_pattern(), lit("")))
    return model.transform(patterns).select(*df.columns, "predicted")


def train_and_classify(
    logs: DataFrame, cutoff: date | datetime, output_dir: str
) -> DataFrame:
    """Train on the rows before ``cutoff`` and classify each distinct message in the rest.

    Training rows are aggregated by pattern and weighted by row count. Saves the model to
    ``output_dir``, with its held-out accuracy and that of a majority-class baseline.
    """
    labelled = logs.filter(col("message").isNotNull()).withColumn(
        "class", severity_class()
    )
    is_training = col("timestamp") < as_utc(cutoff)
    class_counts = [count_if(col("class") == name).alias(name) for name in CLASSES]
    patterns, class_totals = materialize_with_metrics(
        labelled.filter(is_training)
        .groupBy(message_pattern().alias("pattern"))
        .agg(*class_counts),
        **{name: F.sum(name) for name in CLASSES},
    )
    classes = [name for name in CLASSES if class_totals[name]]
    test_df = (
        labelled.filter(~is_training)
        .groupBy("message")
        .agg(
            count("*").alias("entries"),
            count_if(col("class").isNull()).alias("unclassified"),
            *class_counts,
        )
    )
    if classes:
        model = train(patterns, classes)
        model.save(f"{output_dir}/model")
        classified = classify(model, test_df)
    else:
        classified = test_df.withColumn("predicted", lit(DEFAULT_CLASS))

    correct_count = coalesce(
        *(when(col("predicted") == name, col(name)) for name in CLASSES)
    )
    labelled_count = F.sum(col("entries") - col("unclassified"))
    majority_class = max(classes, key=class_totals.get, default=DEFAULT_CLASS)
    classified, metrics = materialize_with_metrics(
        classified,
        accuracy=try_divide(F.sum(correct_count), labelled_count),
        accuracy_of_most_common=try_divide(F.sum(majority_class), labelled_count),
    )
    report_model_metrics(logs.sparkSession, output_dir, metrics)
    return classified.select("message", "entries", "unclassified", "predicted")
