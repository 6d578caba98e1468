"""Train on reported outages to predict a project's outage probability per five-minute window."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p

from logweir.functions.times import MINUTE, as_utc, slot_start
from logweir.learning.reports import report_model_metrics
from logweir.monitoring.outages import join_overlapping_outages
from logweir.monitoring.series import count_per_slot
from logweir.operators.sequences import with_rolling_aggregates
from logweir.scratch import materialize

WINDOW_S = 5 * MINUTE

FEATURES = (
    "log_errors",
    "log_entries",
    "error_share",
    "log_errors_15m",
    "log_entries_1h",
)


def build_examples(logs: DataFrame, outage_reports: DataFrame) -> DataFrame:
    """Build one row per project and non-empty window, with features and the ``in_outage`` label.

    Features have no lookahead: they cover only the window itself and the hour ending with it.
    """
    project_logs = logs.filter(col("project_id").isNotNull())
    rolling_aggs = {
        "errors_15m": (F.sum("errors"), 3),
        "entries_1h": (F.sum("entries"), 12),
    }
    join_keys = ["project_id", "slot"]
    slot_counts = count_per_slot(project_logs, ["project_id"], WINDOW_S)
    windows = materialize(
        with_rolling_aggregates(slot_counts, ["project_id"], "slot", rolling_aggs)
    )
    outage_windows = (
        join_overlapping_outages(windows, outage_reports, WINDOW_S)
        .select(*join_keys)
        .distinct()
    )
    count_cols = ("errors", "entries", *rolling_aggs)
    return (
        windows.join(
            outage_windows.withColumn("in_outage", lit(True)), join_keys, "left"
        )
        .fillna(False, ["in_outage"])
        .withColumns({f"log_{name}": log1p(name) for name in count_cols})
        .withColumn("error_share", col("errors") / col("entries"))
        .withColumn("window_start", slot_start(col("slot"), WINDOW_S))
    )


def train(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression on ``build_examples`` output, save it, and return it reloaded.

    A freshly fitted model references its session, which cannot be serialized to the executors.
    """
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            family="binomial", regParam=0.01, tol=1e-4, probabilityCol="chances"
        ),
    ]
    labelled = train_df.withColumn("label", col("in_outage").cast("int"))
    Pipeline(stages=stages).fit(labelled).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Add the predicted outage ``probability`` to each window."""
    probability = vector_to_array(col("chances"))[1].alias("probability")
    return model.transform(windows).select(*windows.columns, probability)


def train_and_score(
    logs: DataFrame, outage_reports: DataFrame, cutoff: date | datetime, output_dir: str
) -> DataFrame:
    """Train on the windows before ``cutoff`` and score the rest.

    Saves the model to ``output_dir``, with its ROC AUC and that of an error-count baseline. If the
    training set is empty, no model is saved and the score is derived from the error count alone.
    """
    windows = materialize(build_examples(logs, outage_reports))
    is_training = col("window_start") < as_utc(cutoff)
    train_df = windows.filter(is_training)
    test_df = windows.filter(~is_training)
    if train_df.isEmpty():
        scored = test_df.withColumn("probability", col("errors") / (col("errors") + 1))
    else:
        scored = score(train(train_df, f"{output_dir}/model"), test_df)
    metrics = {
        "auc": _compute_auc(scored, "probability"),
        "auc_of_errors": _compute_auc(scored, "errors"),
    }
    report_model_metrics(logs.sparkSession, output_dir, metrics)
    return scored.select(
        "project_id", "window_start", "entries", "errors", "in_outage", "probability"
    )


def _compute_auc(scored: DataFrame, score_col: str) -> float:
    scores_and_labels = scored.select(
        col(score_col).cast("double"), col("in_outage").cast("double")
    )
    return BinaryClassificationEvaluator().evaluate(
        scores_and_labels.toDF("rawPrediction", "label")
    )
