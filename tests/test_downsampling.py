"""Downsampled metric tables deduplicate samples, apply corrections and refresh by day."""

import math

from logweir.monitoring.downsampling import MetricSeries
from tests.builders import at, get_input_files, make_df
from tests.compare import collect_sorted_tuples


def make_metric_point(offset_s, value, delay_s=0, resource=1):
    return (
        resource,
        None,
        "vm",
        "cpu",
        at(seconds=offset_s),
        value,
        at(seconds=offset_s + delay_s),
    )


def test_applies_corrections_and_weights_minutes_equally(spark, dataset):
    first_minute_points = [
        make_metric_point(0, 9),
        make_metric_point(0, 1, 5),
        make_metric_point(0, math.nan, 9),
        make_metric_point(1, 2),
        make_metric_point(1, 3),
    ]
    later_points = [
        make_metric_point(60, 8),
        make_metric_point(60, 8),
        make_metric_point(61, math.inf),
        make_metric_point(3600, 5, resource=2),
    ]
    series = MetricSeries(dataset)
    series.refresh(
        make_df(
            spark,
            "metric_points",
            [*first_minute_points, *later_points, make_metric_point(7200, None)],
        )
    )
    assert [row[3:] for row in collect_sorted_tuples(series.read())] == [
        ("day", at(), 2, 4, 3, 5, 2, 8),
        ("hour", at(), 1, 3, 2, 5, 2, 8),
        ("hour", at(hours=1), 1, 1, 1, 5, 5, 5),
    ]


def test_incremental_refresh_rewrites_only_requested_days(spark, dataset):
    series = MetricSeries(dataset)
    points = [make_metric_point(-1, 1), make_metric_point(0, 2)]
    series.refresh(make_df(spark, "metric_points", points))
    files_before = get_input_files(series.minutes.read())
    series.refresh(
        make_df(spark, "metric_points", [*points, make_metric_point(0, 3, 60)]),
        since=at().date(),
    )
    assert collect_sorted_tuples(series.days.read().select("mean_value")) == [
        (1,),
        (3,),
    ]
    assert len(files_before & get_input_files(series.minutes.read())) == 1
