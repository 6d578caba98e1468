"""Rank the services, releases and error patterns most likely to have caused each outage.

Each candidate's score is the product of five signals:

- logs: its error count during the outage, relative to its baseline error rate at other times;
- calls: whether those errors originate in the candidate or are propagated from a callee;
- timing: how soon after the onset its errors began;
- releases: whether a version was first seen shortly before or at the onset;
- metrics: how far its project's metrics rose above their baseline.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    stddev_pop,
    try_divide,
    unix_seconds,
)

from logweir.analysis.errors import release_error_rates
from logweir.analysis.traces import filter_traced_logs
from logweir.functions.severity import is_error
from logweir.functions.text import message_pattern, non_empty
from logweir.functions.times import DAY, utc_day
from logweir.monitoring.outages import join_active_outages
from logweir.operators.columns import with_labels
from logweir.operators.joins import interval_join, lookup_join
from logweir.scratch import materialize

# Outages are reported manually, so the search starts this long before the reported start.
LOOKBACK = timedelta(minutes=5)

# The score is doubled for a release first seen at most this long before an outage.
RECENT_RELEASE_WINDOW = timedelta(hours=24)

# The score is halved for a candidate whose errors begin this long after the onset.
SCORE_HALF_LIFE = timedelta(minutes=10)

# The ``kind`` of the placeholder row for an outage with no logged errors.
NO_EVIDENCE = "no_evidence"

# Metric z-score at which the anomaly signal saturates and doubles the score.
METRIC_ANOMALY_SATURATION = 3.0

_SUSPECT_KEYS = ["kind", "project_id", "suspect"]
_OUTAGE_COLUMNS = ["outage_id", "started_at", "ended_at"]


def rank_root_causes(
    logs: DataFrame, metric_points: DataFrame, outage_reports: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` root cause candidates per outage and ``kind``, with their evidence.

    The onset is the later of the reported start and the outage's first error. An outage with no
    candidates gets a single row of kind ``no_evidence``.
    """
    outages = outage_reports.select("project_id", *_OUTAGE_COLUMNS).withColumn(
        "started_at", col("started_at") - LOOKBACK
    )
    errors = _extract_errors(logs)
    outage_errors = materialize(_match_errors_to_outages(errors, outages))
    candidates = (
        _explode_suspects(outage_errors)
        .groupBy(*_OUTAGE_COLUMNS, *_SUSPECT_KEYS)
        .agg(
            count("*").alias("errors"),
            avg(col("passed_on").isNull().cast("int")).alias("origin_share"),
            F.min("timestamp").alias("first_error_at"),
        )
    )
    error_totals = (
        _explode_suspects(errors)
        .groupBy(*_SUSPECT_KEYS)
        .agg(count("*").alias("all_errors"))
    )
    rollouts = release_error_rates(logs).select(
        lit("release").alias("kind"),
        "project_id",
        _release_id().alias("suspect"),
        "first_seen",
    )
    anomaly_scores = _score_metric_anomalies(
        metric_points, outage_errors.select("project_id", *_OUTAGE_COLUMNS).distinct()
    )

    time_coverage = errors.agg(
        countDistinct(utc_day()), F.max(unix_seconds("timestamp"))
    )
    num_days, last_error_s = time_coverage.first()
    duration_s = least(unix_seconds("ended_at"), lit(last_error_s)) - unix_seconds(
        "started_at"
    )
    expected_errors = (
        (col("all_errors") - col("errors")) * duration_s / (max(num_days, 1) * DAY)
    )
    onsets = outage_errors.groupBy("outage_id").agg(
        greatest(F.min("timestamp"), F.min("started_at") + LOOKBACK).alias("onset")
    )
    is_recent = col("first_seen").between(
        col("onset") - RECENT_RELEASE_WINDOW, col("onset") + LOOKBACK
    )
    delay_s = greatest(unix_seconds("first_error_at") - unix_seconds("onset"), lit(0))
    derived_cols = {
        "expected_errors": expected_errors,
        "delay_s": delay_s,
        "fresh_release": coalesce(is_recent, lit(False)),
    }
    score = (
        col("errors")
        * log1p(col("errors") / (col("expected_errors") + 1))
        * (1 + col("origin_share"))
        * (1 + col("fresh_release").cast("int"))
        * (1 + col("metric_strain"))
        / (1 + col("delay_s") / SCORE_HALF_LIFE.total_seconds())
    )
    rank_window = Window.partitionBy("outage_id", "kind").orderBy(
        desc("score"), "first_error_at", "project_id", "suspect"
    )
    evidence_cols = ["errors", "origin_share", *derived_cols, "metric_strain"]
    ranked = (
        candidates.join(error_totals, _SUSPECT_KEYS)
        .join(onsets, "outage_id")
        .join(rollouts, _SUSPECT_KEYS, "left")
        .join(anomaly_scores, ["outage_id", "project_id"], "left")
        .fillna(0.0, ["metric_strain"])
        .withColumns(derived_cols)
        .withColumn("score", score)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "outage_id",
            "kind",
            "place",
            "project_id",
            "suspect",
            "score",
            *evidence_cols,
        )
    )
    defaults = {"kind": NO_EVIDENCE, "place": 1, "score": 0.0, "errors": 0}
    return (
        outage_reports.select("outage_id")
        .join(ranked, "outage_id", "left")
        .fillna(defaults)
    )


def _extract_errors(logs: DataFrame) -> DataFrame:
    errors = logs.filter(is_error() & col("project_id").isNotNull())
    return materialize(
        with_labels(errors, "component", "version", "parent_span").select(
            "timestamp",
            "project_id",
            non_empty("trace_id").alias("trace_id"),
            "span_id",
            "parent_span",
            "component",
            "version",
            message_pattern().alias("pattern"),
        )
    )


def _match_errors_to_outages(errors: DataFrame, outages: DataFrame) -> DataFrame:
    """Match each outage to its project's errors and to other projects' errors in the same traces.

    An error is flagged as propagated (``passed_on``) if a child of its span also failed.
    """
    project_errors = join_active_outages(errors, outages)
    traces = filter_traced_logs(project_errors).select(
        "trace_id", col("project_id").alias("reported"), *_OUTAGE_COLUMNS
    )
    cross_project_errors = interval_join(
        filter_traced_logs(errors),
        traces.distinct(),
        ["trace_id"],
        "timestamp",
        "started_at",
        "ended_at",
    ).filter(col("project_id") != col("reported"))
    span_keys = ["trace_id", "span_id"]
    parent_spans = (
        errors.select("trace_id", "parent_span").toDF(*span_keys).dropna().distinct()
    )
    outage_errors = project_errors.unionByName(cross_project_errors.drop("reported"))
    return lookup_join(
        outage_errors,
        parent_spans.withColumn("passed_on", lit(True)),
        span_keys,
        "left",
    )


def _release_id() -> Column:
    return concat("component", lit("@"), "version")


def _explode_suspects(errors: DataFrame) -> DataFrame:
    """Explode each error into one row each for its service, release and pattern, skipping nulls."""
    candidates = create_map(
        lit("service"),
        "component",
        lit("release"),
        _release_id(),
        lit("pattern"),
        "pattern",
    )
    return errors.select("*", explode(candidates).alias("kind", "suspect")).dropna(
        subset="suspect"
    )


def _score_metric_anomalies(metric_points: DataFrame, outages: DataFrame) -> DataFrame:
    """Compute an anomaly score from 0 to 1 per outage and project from the highest metric z-score."""
    series_keys = ["project_id", "metric"]
    finite_points = metric_points.filter(F.abs("reading") < float("inf")).select(
        *series_keys, "sampled_at", "reading"
    )
    baselines = finite_points.groupBy(*series_keys).agg(
        avg("reading").alias("mean"), stddev_pop("reading").alias("deviation")
    )
    max_z_score = F.max(try_divide(col("during") - col("mean"), "deviation"))
    anomaly_score = least(
        greatest(max_z_score / METRIC_ANOMALY_SATURATION, lit(0.0)), lit(1.0)
    )
    return (
        join_active_outages(finite_points, outages, "sampled_at")
        .groupBy("outage_id", *series_keys)
        .agg(avg("reading").alias("during"))
        .join(baselines, series_keys)
        .groupBy("outage_id", "project_id")
        .agg(F.round(anomaly_score, 6).alias("metric_strain"))
    )
