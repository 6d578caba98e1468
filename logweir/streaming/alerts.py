"""Streaming evaluation of alert policies on log messages and metric points."""

from __future__ import annotations

from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from logweir.functions.severity import is_error
from logweir.functions.times import MINUTE, slot, slot_start, utc_day
from logweir.monitoring.alerts import (
    HIGH_ERROR_RATE,
    NO_DATA,
    OPEN,
    RECOVERED,
    AlertPolicy,
    evaluate_conditions,
)
from logweir.monitoring.series import filter_by_resource_type, get_valid_readings
from logweir.operators.joins import lookup_join
from logweir.sources.tables import SCHEMAS
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.bundles import apply_with_bucketed_state, iter_series
from logweir.streaming.job import is_timely, parse_timely_entries
from logweir.streaming.minutes import MinuteSeriesJob

_STATE_SCHEMA = (
    "runs array<struct<condition: long, breached_at: long, streak: long, alarmed: boolean>>, "
    "opened_at long"
)


class IncidentJob(MinuteSeriesJob):
    """Base job that inserts a series' incident when it opens and updates it when it closes.

    A condition raises an alarm after breaching for its required number of consecutive minutes, and
    clears it on its next healthy minute. An incident stays open while any alarm is active.
    Timeouts use event time: an alarm expires for lack of data once any series has a minute at or
    past the alarm's deadline.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        table: str,
        series_schema: str,
        auto_close_s: int,
        key_schema: str | None = None,
    ):
        key_schema = key_schema or f"{series_schema}, condition_id long, needed long"
        super().__init__(dataset, checkpoint, key_schema)
        self.series_schema = series_schema
        self.series_keys = StructType.fromDDL(series_schema).names
        self.auto_close_s = auto_close_s
        self.incidents = LoadTable(dataset, table, ["opened_date"]).create(
            f"{series_schema}, opened_at timestamp, closed_at timestamp, status string, "
            "opened_date date"
        )

    @abstractmethod
    def _breach(self) -> Column:
        """Return a predicate for whether a finalized minute breaches its condition."""

    def _per_condition(self, minutes: DataFrame) -> DataFrame:
        """Return the minutes keyed by series and condition. Override for a custom ``key_schema``."""
        return minutes

    def _follow(
        self, minutes: DataFrame, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        minutes = self._per_condition(minutes)
        evaluations = minutes.withWatermark("window_end", "0 seconds").select(
            *self.series_keys,
            "condition_id",
            "needed",
            "window_end",
            unix_seconds("window_end").alias("end"),
            coalesce(self._breach(), lit(False)).alias("breach"),
        )
        changes = apply_with_bucketed_state(
            evaluations,
            self.series_schema,
            _make_incident_tracker(self.auto_close_s),
            output_schema="opened_at long, closed_at long, status string",
            state_schema=_STATE_SCHEMA,
            timeout=GroupStateTimeout.EventTimeTimeout,
        )
        return start_foreach_batch(
            changes, checkpoint, self._upsert, every, [self.incidents]
        )

    def _upsert(self, changes: DataFrame, load_id: str) -> None:
        timestamps = {
            name: timestamp_seconds(name) for name in ("opened_at", "closed_at")
        }
        updates = changes.withColumns(timestamps).withColumn(
            "opened_date", utc_day("opened_at")
        )
        merge_aggs = {
            "closed_at": F.max("closed_at"),
            "status": max_by("status", col("closed_at").isNotNull()),
        }
        self.incidents.merge(
            updates, [*self.series_keys, "opened_at"], merge_aggs, load_id
        )

    def read(self) -> DataFrame:
        return self.incidents.read().drop("opened_date", "load_id")


class LiveAlerts(IncidentJob):
    """Tracks each project's error-rate policy incidents in the ``incidents`` table."""

    def __init__(
        self, dataset: Dataset, checkpoint: str, policy: AlertPolicy = HIGH_ERROR_RATE
    ):
        super().__init__(
            dataset, checkpoint, "incidents", "project_id string", policy.auto_close_s
        )
        self.policy = policy

    def _samples(self, stream: DataFrame) -> DataFrame:
        return filter_by_resource_type(
            parse_timely_entries(stream), self.policy.resource_type
        ).select(
            "project_id",
            lit(0).cast("long").alias("condition_id"),
            lit(self.policy.minutes).cast("long").alias("needed"),
            col("timestamp").alias("at"),
            is_error().cast("double").alias("value"),
        )

    def _breach(self) -> Column:
        return self.policy.breached_by(col("sum") / col("count"))


class LivePolicies(IncidentJob):
    """Tracks incidents per policy and resource in the ``policy_incidents`` table.

    The ``conditions`` table is read each time the job starts. Only timely readings are evaluated;
    the rest are quarantined in the ``untimely_readings`` table.

    Conditions are evaluated on the maximum reading of a finalized minute, so each minute is
    shuffled and stored in state once, regardless of how many conditions use its metric.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        conditions: DataFrame,
        auto_close_s: int = AlertPolicy.auto_close_s,
    ):
        series_schema = "policy_name string, resource_id bigint"
        key_schema = "resource_id bigint, resource_type string, metric string"
        super().__init__(
            dataset,
            checkpoint,
            "policy_incidents",
            series_schema,
            auto_close_s,
            key_schema,
        )
        self.conditions = conditions
        self.untimely = LoadTable(dataset, "untimely_readings").create(
            SCHEMAS["metric_points"]
        )

    def _start(
        self, stream: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        yield from super()._start(stream, every=every)
        untimely = stream.where(~is_timely("sampled_at", "received_at"))
        checkpoint = f"{self.checkpoint}/untimely"
        yield start_foreach_batch(
            untimely, checkpoint, self.untimely.append, every, [self.untimely]
        )

    def _samples(self, stream: DataFrame) -> DataFrame:
        timely = stream.where(is_timely("sampled_at", "received_at"))
        monitored_metrics = self.conditions.groupBy("metric").agg(
            bool_or(isnull("resource_type")).alias("any_type"),
            collect_set("resource_type").alias("types"),
        )
        return (
            lookup_join(get_valid_readings(timely), monitored_metrics, ["metric"])
            .where(col("any_type") | array_contains("types", col("resource_type")))
            .select(
                *self.keys, col("sampled_at").alias("at"), col("reading").alias("value")
            )
        )

    def _per_condition(self, minutes: DataFrame) -> DataFrame:
        max_reading = {
            "reading": col("max"),
            "sampled_at": slot_start(slot("window_end") - 1),
        }
        return evaluate_conditions(minutes.withColumns(max_reading), self.conditions)

    def _breach(self) -> Column:
        return col("breach")


@dataclass
class _BreachRun:
    """A condition's run of breaches since it was last healthy. Times are Unix epoch seconds."""

    condition: int
    breached_at: int
    streak: int = 0
    alarmed: bool = False


class _SeriesState:
    """State of one series: its breach runs, open incident and incident ``changes`` to emit."""

    def __init__(self, runs: Iterable[tuple], opened_at: int | None, auto_close_s: int):
        self.runs = {run[0]: _BreachRun(*run) for run in runs}
        self.opened_at = opened_at
        self.auto_close_s = auto_close_s
        self.changes: list[tuple[int, int | None, str]] = []

    def take_minute(self, end: int, evaluations: dict[tuple[int, int], bool]) -> None:
        """Apply a minute's evaluations together, so back-to-back alarms form a single incident."""
        self.pass_time(end - 1)
        recovered = False
        for (condition, min_streak), breach in evaluations.items():
            run = self.runs.pop(condition, None) or _BreachRun(condition, end)
            if breach:
                streak = run.streak + 1 if run.breached_at == end - MINUTE else 1
                self.runs[condition] = _BreachRun(
                    condition, end, streak, run.alarmed or streak >= min_streak
                )
            else:
                recovered |= run.alarmed
        if self.opened_at is None and self._is_alarmed():
            self.opened_at = end
            self.changes.append((end, None, OPEN))
        if recovered:
            self._drop_silent(end)
            self._close_unless_alarmed(end, RECOVERED)

    def pass_time(self, cutoff: int) -> None:
        """Expire alarms whose deadline is at or before ``cutoff``."""
        if deadlines := self._drop_silent(cutoff):
            self._close_unless_alarmed(max(deadlines), NO_DATA)

    def deadline(self, run: _BreachRun) -> int:
        return run.breached_at + self.auto_close_s

    def _drop_silent(self, cutoff: int) -> list[int]:
        expired_runs = [
            run for run in self.runs.values() if self.deadline(run) <= cutoff
        ]
        for run in expired_runs:
            del self.runs[run.condition]
        return [self.deadline(run) for run in expired_runs if run.alarmed]

    def _is_alarmed(self) -> bool:
        return any(run.alarmed for run in self.runs.values())

    def _close_unless_alarmed(self, closed_at: int, status: str) -> None:
        if not self._is_alarmed():
            self.changes.append((self.opened_at, closed_at, status))
            self.opened_at = None


def _drop_repeated_healthy_minutes(minutes: pd.DataFrame) -> pd.DataFrame:
    """Keep only the first of a condition's consecutive healthy minutes; the rest cannot end a run.

    A resource that reports under multiple types has multiple evaluations per minute. Breaches sort
    last within a minute, so the next minute is compared against the breach.
    """
    series, condition = (
        pd.factorize(minutes[name])[0] for name in ("series", "condition_id")
    )
    end = minutes["end"].to_numpy()
    breach = minutes["breach"].to_numpy()
    order = np.lexsort((breach, end, condition, series))
    prev, curr = order[:-1], order[1:]
    same_group = (series[prev] == series[curr]) & (condition[prev] == condition[curr])
    repeated_healthy = same_group & ~breach[prev] & ~breach[curr]
    return minutes.take(np.append(order[:1], curr[~repeated_healthy]))


def _make_incident_tracker(auto_close_s: int) -> Callable:
    """Build the per-bucket state function. A series has state only while it has a breach run."""

    def track_incidents(
        _bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ):
        series_states = defaultdict(lambda: _SeriesState((), None, auto_close_s))
        for key, runs, opened_at in state.get[0] if state.exists else ():
            series_states[key] = _SeriesState(runs, opened_at, auto_close_s)

        event_time = state.getCurrentWatermarkMs() // 1000
        if not state.hasTimedOut:
            minutes = pd.concat(chunks, ignore_index=True)
            # The watermark lags by one batch, but later batches never contain an earlier minute.
            event_time = max(event_time, int(minutes["end"].max()))
            columns = "end", "condition_id", "needed", "breach"
            for key, rows in iter_series(
                _drop_repeated_healthy_minutes(minutes), *columns
            ):
                for end, minute_rows in groupby(rows, itemgetter(0)):
                    # Breaches sort last, so they override a condition's healthy evaluations.
                    series_states[key].take_minute(
                        end, {row[1:3]: row[3] for row in minute_rows}
                    )

        active_states, deadlines, changes = [], [], []
        for key, series_state in series_states.items():
            series_state.pass_time(event_time)
            changes += [(key, *change) for change in series_state.changes]
            if runs := series_state.runs.values():
                active_states.append(
                    (key, list(map(astuple, runs)), series_state.opened_at)
                )
                deadlines += map(series_state.deadline, runs)
        if active_states:
            state.update((active_states,))
            state.setTimeoutTimestamp(min(deadlines) * 1000 - 1)
        else:
            state.remove()
        if changes:
            columns = ["series", "opened_at", "closed_at", "status"]
            yield pd.DataFrame(changes, columns=columns, dtype=object)

    return track_incidents
