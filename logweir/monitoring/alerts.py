"""Evaluate threshold alert policies against recorded logs and metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from logweir.functions.times import MINUTE, as_utc, slot, slot_end
from logweir.monitoring.series import (
    count_per_slot,
    filter_by_resource_type,
    get_valid_readings,
)
from logweir.operators.joins import lookup_join
from logweir.operators.sequences import merge_runs, with_rolling_aggregates
from logweir.scratch import materialize_with_metrics

OPEN = "open"
RECOVERED = "recovered"
NO_DATA = "no_data"

# Sentinel end time, in epoch seconds, for alarms that are still open.
_UNBOUNDED_END = 2**62


@dataclass(frozen=True)
class AlertPolicy:
    """Opens an incident when a series stays strictly above ``threshold`` for ``duration_s``.

    The incident closes on the first healthy minute, or ``auto_close_s`` after the last breaching
    minute. ``resource_type`` filters the rows to evaluate; None includes all rows.
    """

    resource_type: str | None = None
    threshold: float = 0.1
    duration_s: int = 300
    auto_close_s: int = 1800

    def __post_init__(self) -> None:
        if self.auto_close_s < MINUTE:
            raise ValueError(
                "An incident cannot close sooner than the next minute is known"
            )

    @property
    def minutes(self) -> int:
        """The number of consecutive breaching minutes required to open an incident."""
        return max(1, math.ceil(self.duration_s / MINUTE))

    def breached_by(self, value: Column) -> Column:
        return value > self.threshold


HIGH_ERROR_RATE = AlertPolicy(resource_type="pubsub_topic")


def incidents(
    minutes: DataFrame,
    keys: Sequence[str],
    policy: AlertPolicy,
    as_of: datetime | None = None,
) -> DataFrame:
    """Detect incidents from one row (``slot``, ``breach``) per key and non-empty minute.

    An episode is a run of breaching minutes, each within the auto-close timeout of the previous
    one, plus the healthy minute that ends it. It becomes an incident at the first minute where
    ``fires`` is true. If that column is missing, a minute fires once the breach has lasted for the
    policy's duration. An unrecovered incident remains open if its auto-close deadline is after
    ``as_of``, which defaults to the end of the latest minute across all series.
    """
    minute, breach = col("slot"), col("breach")
    if as_of is None:
        minutes, latest = materialize_with_metrics(minutes, slot=F.max(minute))
        now = slot_end(lit(latest["slot"]).cast("long"))
    else:
        now = lit(as_utc(as_of))
        minutes = minutes.filter(slot_end(minute) <= now)
    if "fires" not in minutes.columns:
        rolling_aggs = {"streak": (count_if(breach), policy.minutes)}
        minutes = with_rolling_aggregates(minutes, keys, "slot", rolling_aggs)
        minutes = minutes.withColumn("fires", col("streak") == policy.minutes)

    intervals = minutes.select(
        *keys,
        minute.alias("first"),
        minute.alias("last"),
        when(col("fires"), minute).alias("fired"),
        when(~breach, minute).alias("healed"),
    )
    recovered = col("healed").isNotNull()
    episodes = merge_runs(
        intervals,
        keys,
        reach=when(~recovered, col("last") + policy.auto_close_s // MINUTE),
        combine={"fired": F.min, "healed": F.min},
        keep=col("fired").isNotNull(),
    )
    deadline = timestamp_seconds((col("last") + 1) * MINUTE + policy.auto_close_s)
    closed_at = when(recovered, slot_end(col("healed"))).when(deadline <= now, deadline)
    return episodes.select(
        *keys,
        slot_end(col("fired")).alias("opened_at"),
        closed_at.alias("closed_at"),
        when(recovered, RECOVERED)
        .when(deadline <= now, NO_DATA)
        .otherwise(OPEN)
        .alias("status"),
    )


def error_rate_incidents(
    logs: DataFrame,
    policy: AlertPolicy = HIGH_ERROR_RATE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Detect incidents in each project's per-minute error rate."""
    counts = count_per_slot(
        filter_by_resource_type(logs, policy.resource_type), ["project_id"]
    )
    breach = policy.breached_by(col("errors") / col("entries"))
    minutes = counts.select("project_id", "slot", breach.alias("breach"))
    return incidents(minutes, ["project_id"], policy, as_of)


def metric_incidents(
    points: DataFrame, metric: str, policy: AlertPolicy, as_of: datetime | None = None
) -> DataFrame:
    """Detect incidents in ``metric`` per resource. A minute breaches if any reading in it does."""
    minutes = (
        get_valid_readings(
            filter_by_resource_type(points, policy.resource_type), metric
        )
        .groupBy("resource_id", slot("sampled_at").alias("slot"))
        .agg(policy.breached_by(F.max("reading")).alias("breach"))
    )
    return incidents(minutes, ["resource_id"], policy, as_of)


def firing_policies(points: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return, per policy and resource, the minutes when any condition has held for its duration."""
    return (
        _firing_conditions(points, conditions)
        .groupBy(
            "policy_name", "resource_id", slot_end(col("slot")).alias("window_end")
        )
        .agg(count("*").cast("int").alias("conditions_firing"))
    )


def _firing_conditions(points: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return each condition's firing minutes, filtering first so only breaches are shuffled."""
    keys = ["condition_id", "policy_name", "needed", "resource_id"]
    breaches = (
        evaluate_conditions(points, conditions)
        .filter("breach")
        .select(*keys, col("slot").alias("first"))
        .distinct()
        .withColumn("last", col("first"))
    )
    firing_start = col("first") + col("needed") - 1
    runs = merge_runs(
        breaches, keys, reach=col("last") + 1, keep=firing_start <= col("last")
    )
    return runs.withColumn("slot", explode(sequence(firing_start, "last")))


def policy_incidents(
    points: DataFrame,
    conditions: DataFrame,
    auto_close_s: int = AlertPolicy.auto_close_s,
    as_of: datetime | None = None,
) -> DataFrame:
    """Detect incidents for each policy and resource.

    Conditions open and close alarms independently, so a healthy metric never closes the alarm of a
    metric with missing data. An incident stays open while any of the policy's alarms is open.
    """
    series_keys = ["policy_name", "resource_id"]
    keys = [*series_keys, "condition_id"]
    evaluated = evaluate_conditions(points, conditions).select(*keys, "slot", "breach")
    fired = _firing_conditions(points, conditions).select(
        *keys, "slot", lit(True).alias("fires")
    )
    minutes = (
        evaluated.unionByName(fired, allowMissingColumns=True)
        .groupBy(*keys, "slot")
        .agg(bool_or("breach").alias("breach"), bool_or("fires").alias("fires"))
    )
    alarms = incidents(minutes, keys, AlertPolicy(auto_close_s=auto_close_s), as_of)
    return _merge_alarms(alarms, series_keys)


def _merge_alarms(alarms: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent alarms into incidents.

    The status comes from the last alarm to close, preferring recovered on ties. A condition raises
    at most one alarm every two minutes, regardless of the number of readings in its series.
    """
    end = coalesce(unix_seconds("closed_at"), lit(_UNBOUNDED_END))
    window = Window.partitionBy(*series_keys).orderBy("opened_at", "condition_id")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    last_alarm = F.max(struct(end, col("status") == RECOVERED, "closed_at", "status"))
    return (
        alarms.withColumn("apart", unix_seconds("opened_at") > prev_max_end)
        .withColumn("incident", count_if("apart").over(window))
        .groupBy(*series_keys, "incident")
        .agg(F.min("opened_at").alias("opened_at"), last_alarm.alias("last"))
        .select(*series_keys, "opened_at", "last.closed_at", "last.status")
    )


def evaluate_conditions(points: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each valid reading to its matching conditions and add ``slot`` and ``breach``."""
    rules = conditions.select(
        "condition_id",
        "policy_name",
        "metric",
        "threshold",
        col("resource_type").alias("only_type"),
        greatest(ceil(col("duration_s") / MINUTE), lit(1)).alias("needed"),
    )
    breach = col("reading") > col("threshold")
    return (
        lookup_join(get_valid_readings(points), rules, ["metric"])
        .filter(col("only_type").isNull() | (col("only_type") == col("resource_type")))
        .withColumns({"slot": slot("sampled_at"), "breach": breach})
    )
