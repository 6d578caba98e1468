"""Evaluate models on held-out data or on synthetic logs with known ground truth."""

import json
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from logweir.learning import clusters, outages, severity, templates, volume
from logweir.learning.root_causes import rank_root_causes
from logweir.learning.trace_anomalies import rank_traces
from logweir.plans import learning
from logweir.plans.defaults import TRAINING_END
from logweir.plans.sql import with_common_ctes
from logweir.sources.tables import read_table
from tests.builders import at, make_df, make_record
from tests.compare import collect_dicts, collect_sorted_tuples

CLASSIFIED_LOGS_SQL = """
    SELECT *, if(is_error, 'error', if(level = 'NOTICE', 'info', lower(level))) AS class
    FROM logs WHERE message IS NOT NULL"""


def auc(rows: list[dict], score_col: str) -> float:
    pdf = pd.DataFrame(rows)
    positives = pdf["in_outage"].sum()
    rank_sum = pdf[score_col].rank()[pdf["in_outage"]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )


def test_volume_spikes_are_flagged_with_few_false_positives(spark, tables):
    scored_df = learning.volume_anomalies(spark, tables.folder)
    expected_sql = """
        SELECT *, avg(entries) FILTER (hour_start < '2024-03-18') OVER (PARTITION BY project_id)
            AS usual
        FROM (
            SELECT project_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS entries
            FROM logs WHERE project_id IS NOT NULL GROUP BY ALL
        )
        QUALIFY hour_start >= '2024-03-18' AND usual IS NOT NULL"""
    tables.assert_same(
        scored_df.drop("expected", "score", "anomalous"), with_common_ctes(expected_sql)
    )
    non_spike_flags = []
    for row in collect_dicts(scored_df):
        assert math.isfinite(row["score"]) and row["anomalous"] == (row["score"] > 1)
        assert 0 <= row["expected"] < (row["entries"] if row["anomalous"] else math.inf)
        if row["entries"] >= 20 and row["entries"] > 10 * row["usual"]:
            assert row["anomalous"]
        else:
            non_spike_flags.append(row["anomalous"])
    assert sum(non_spike_flags) <= math.ceil(0.05 * len(non_spike_flags))


def test_overall_volume_growth_does_not_flag_every_hour(spark, folder):
    hourly_counts = {hour: 5 if hour < 0 else 40 for hour in range(-50, 50)} | {7: 51}
    rows = [
        make_record(at(hours=hour))
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    logs = make_df(spark, "stored_logs", rows)
    volume.learn_baselines(logs, at(), folder)
    anomalies_df = volume.score_hours(logs, at(), folder).where("anomalous")
    assert collect_sorted_tuples(anomalies_df.select("hour_start")) == [(at(hours=7),)]


def test_forecast_is_no_worse_than_seasonal_naive_without_data_leakage(spark, sample):
    forecast_df = learning.volume_forecast(spark, sample.folder)
    expected_sql = """
        SELECT project_id, day AS log_date, count(*) FILTER (log_date = day) AS actual,
               count(*) FILTER (log_date = day - 7) AS week_before
        FROM (SELECT *, DATE '2024-04-08' + unnest(range(7))::INT AS day FROM logs)
        WHERE project_id IS NOT NULL
        GROUP BY project_id, day
        HAVING bool_or(timestamp >= '2024-01-01' AND timestamp < '2024-04-08')"""
    sample.assert_same(forecast_df.drop("forecast"), with_common_ctes(expected_sql))
    pdf = pd.DataFrame(collect_dicts(forecast_df))
    assert pdf.forecast.between(0, 1e9).all()
    assert (pdf.forecast - pdf.actual).abs().sum() <= (
        pdf.week_before - pdf.actual
    ).abs().sum()
    training_logs = read_table(spark, sample.folder, "stored_logs").where(
        "timestamp < '2024-04-08'"
    )
    holdout_forecast_df = volume.forecast_week(
        training_logs, date(2024, 1, 1), date(2024, 4, 7)
    )
    assert collect_sorted_tuples(
        holdout_forecast_df.drop("actual")
    ) == collect_sorted_tuples(forecast_df.drop("actual"))


def test_outage_auc_is_comparable_to_error_count_baseline(spark, sample, folder):
    logs, reports = (
        read_table(spark, sample.folder, t) for t in ("stored_logs", "outage_reports")
    )
    rows = collect_dicts(outages.train_and_score(logs, reports, TRAINING_END, folder))
    assert auc(rows, "probability") >= auc(rows, "errors") - 0.03
    metrics = spark.read.json(f"{folder}/quality").first()
    assert metrics.auc == pytest.approx(auc(rows, "probability"), abs=0.01)

    training_reports = reports.where(col("started_at") < TRAINING_END)
    holdout_rows = collect_dicts(
        outages.train_and_score(logs, training_reports, TRAINING_END, f"{folder}/blind")
    )
    probs, holdout_probs = (
        sorted(row["probability"] for row in result) for result in (rows, holdout_rows)
    )
    assert probs == pytest.approx(holdout_probs, abs=1e-9)


def test_windows_are_labelled_by_overlapping_outage_reports(spark, tables):
    scored_df = learning.outage_classifier(spark, tables.folder)
    expected_sql = """
        SELECT *, EXISTS (
            FROM outage_reports r
            WHERE r.project_id = w.project_id AND started_at < window_start + INTERVAL 5 MINUTES
              AND coalesce(ended_at > greatest(window_start, started_at), true)
        ) AS in_outage
        FROM (
            SELECT project_id, time_bucket(INTERVAL 5 MINUTES, timestamp) AS window_start,
                   count(*) AS entries, count(*) FILTER (is_error) AS errors
            FROM logs WHERE project_id IS NOT NULL AND timestamp >= '2024-03-18' GROUP BY ALL
        ) w"""
    valid_df = scored_df.where(col("probability").between(0, 1))
    tables.assert_same(valid_df.drop("probability"), with_common_ctes(expected_sql))


def test_training_without_outages_predicts_zero_probability(spark, folder):
    logs = make_df(
        spark, "stored_logs", [make_record(at(hours=hour)) for hour in (-2, -1, 1)]
    )
    scored_df = outages.train_and_score(
        logs, make_df(spark, "outage_reports", []), at(), folder
    )
    assert [row.probability for row in scored_df.collect()] == [0.0]


def test_severity_error_rate_is_at_most_half_of_majority_class_baseline(
    spark, sample, folder
):
    logs = read_table(spark, sample.folder, "stored_logs")
    result = severity.train_and_classify(logs, TRAINING_END, folder)
    predictions = dict(collect_sorted_tuples(result.select("message", "predicted")))
    rows = sample.rows(
        f"SELECT message, class, log_date FROM ({CLASSIFIED_LOGS_SQL}) WHERE class NOT NULL"
    )
    majority_class = pd.Series(
        row["class"] for row in rows if row["log_date"] < TRAINING_END
    ).mode()[0]
    holdout_rows = [row for row in rows if row["log_date"] >= TRAINING_END]
    num_misclassified = sum(
        predictions[row["message"]] != row["class"] for row in holdout_rows
    )
    assert (
        num_misclassified
        <= sum(row["class"] != majority_class for row in holdout_rows) / 2
    )
    metrics = spark.read.json(f"{folder}/quality").first()
    assert metrics.accuracy == pytest.approx(1 - num_misclassified / len(holdout_rows))

    unseen_df = make_df(
        spark, "message string", [("",), (None,), ("zzz",), ("out of memory in zzz",)]
    )
    unseen_predictions = dict(
        collect_sorted_tuples(
            severity.classify(PipelineModel.load(f"{folder}/model"), unseen_df)
        )
    )
    assert (
        all(unseen_predictions.values())
        and unseen_predictions["out of memory in zzz"] == "error"
    )


def test_every_holdout_message_is_classified(spark, tables):
    expected_sql = f"""
        SELECT message, count(*) AS entries, count(*) - count(class) AS unclassified
        FROM ({CLASSIFIED_LOGS_SQL}) WHERE timestamp >= '2024-03-18' GROUP BY message"""
    result = learning.severity_classifier(spark, tables.folder).dropna(
        subset="predicted"
    )
    tables.assert_same(result.drop("predicted"), with_common_ctes(expected_sql))


def test_classes_missing_from_training_do_not_shift_label_indices(spark, folder):
    severities = {"disk full": "ERROR", "slow reply": "WARNING"}
    rows = [
        make_record(at(hours=h), message=m, severity=severities[m])
        for m in severities
        for h in (-1, 1)
    ]
    result = severity.train_and_classify(
        make_df(spark, "stored_logs", rows), at(), folder
    )
    assert [row[-1] for row in collect_sorted_tuples(result)] == ["error", "warning"]


def test_clustering_converges_with_low_within_cluster_variance(spark, sample):
    result = learning.service_clusters(spark, sample.folder)
    expected_sql = """
        SELECT project_id, component, count(*) AS entries,
               avg((level = 'DEBUG')::INT) AS debug_share,
               avg((level IN ('INFO', 'NOTICE'))::INT) AS info_share,
               avg((level = 'WARNING')::INT) AS warning_share, avg(is_error::INT) AS error_share
        FROM labelled WHERE project_id NOT NULL AND component NOT NULL AND level NOT NULL
        GROUP BY ALL"""
    sample.assert_same(result.drop("cluster"), with_common_ctes(expected_sql))
    services = pd.DataFrame(collect_dicts(result))
    features = services.filter(like="_share")
    centroids = features.groupby(services.cluster).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), centroids.index.get_indexer(services.cluster)
    ]
    assert set(services.cluster) <= set(range(5))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    levels = {"a": "INFO", "b": "NOTICE", "c": "ERROR"}
    rows = [
        make_record(labels={"component": name}, severity=levels[name])
        for name in levels
    ]
    result = clusters.cluster_services(make_df(spark, "stored_logs", rows))
    a, b, c = (row[-1] for row in collect_sorted_tuples(result))
    assert a == b != c


def test_templates_mask_numbers_and_variable_tokens(spark):
    names = ["ada", "bo", "cy", "di", "ed", "flo"]
    messages = [
        f"user {payer} paid {payee} 12 euros" for payer in names for payee in names
    ]
    messages += ["user zed paid zoe 7 euros", "disk full", "disk empty", *names]
    logs = make_df(spark, "message string", [(text,) for text in messages])
    templates_df = templates.learn_templates(logs)
    expected = {"user <*> paid <*> <*> euros", "disk full", "disk empty", *names}
    assert {row.template for row in templates_df.collect()} == expected
    unseen_df = make_df(
        spark, "message string", [("user bo paid cy 3 euros",), ("new kind 4",)]
    )
    assert collect_sorted_tuples(
        templates.assign_templates(unseen_df, templates_df).select(
            "template", "parameters"
        )
    ) == [
        ("new kind <*>", ["4"]),
        ("user <*> paid <*> <*> euros", ["bo", "cy", "3"]),
    ]


def test_template_and_parameters_reconstruct_every_message(spark, tables):
    rows = collect_dicts(learning.log_templates(spark, tables.folder))
    assert len(rows) == read_table(spark, tables.folder, "stored_logs").count()
    for row in rows:
        if row["message"] is None:
            assert row["template"] is None
            continue
        literals = row["template"].split("<*>")
        parameters = json.loads(row["parameters"])
        assert len(literals) - len(parameters) in (0, 1)
        assert "".join(map("".join, zip(literals, [*parameters, ""]))) == row["message"]


def test_letter_only_ids_stack_traces_and_truncated_suffixes_match_base_template(spark):
    frames = [f"\n    at api.step{depth}(api.py:{depth})" for depth in range(40)]
    suffixes = ["".join(frames[:depth]) for depth in (1, 7, 40)]
    suffixes += [
        "\n    at ap...[TRUNCATED]",
        " ab" * 99 + " a...[TRUNCATED]",
        " " + "🧱ü" * 50,
    ]
    messages = [f"job 4f{number} finished, {number} rows" for number in range(30)]
    edge_cases = [
        "job acceefba finished, 3 rows",
        *(messages[3] + suffix for suffix in suffixes),
    ]
    logs = make_df(spark, "message string", [(text,) for text in messages + edge_cases])
    rows = templates.assign_templates(logs, templates.learn_templates(logs)).collect()
    rows_by_message = {row.message: row for row in rows}
    assert {row.template for row in rows_by_message.values()} == {
        "job <*> finished, <*> rows"
    }
    expected = [["acceefba", "3"], *(["4f3", "3", suffix] for suffix in suffixes)]
    assert [rows_by_message[text].parameters for text in edge_cases] == expected


def test_templates_include_text_after_line_breaks_padding_and_stack_frames(spark):
    # These messages and stack traces are synthetic.
    frames = "\n    at api.step(api.py:7)" * 3
    python_frames = '\n  File "a.py", line 1\n    go()' * 2
    expected = {
        "\nqueue drained": ("\nqueue drained", []),
        "=" * 70 + " started": ("<*> started", ["=" * 70]),
        "state:" + " " * 9 + "up": ("state:<*>up", [" " * 9]),
        "state:" + " " * 20 + "down": ("state:<*>down", [" " * 20]),
        "sync failed\nretry in 5 s": ("sync failed\nretry in <*> s", ["5"]),
        f"crash{frames}\nCaused by: x{frames}": (
            "crash<*>\nCaused by: x",
            [frames, frames],
        ),
        f"Traceback:{python_frames}\nKeyError": (
            "Traceback:<*>\nKeyError",
            [python_frames],
        ),
        "lease ffffffff expired": ("lease <*> expired", ["ffffffff"]),
        "tick" + " ab" * 20 + " a": ("tick", [" ab" * 20 + " a"]),
        "tick\n": ("tick", ["\n"]),
        "a <*>" + "-" * 50_000 + "b": ("a <*><*>b", ["<*>", "-" * 50_000]),
        "": ("", []),
        None: (None, None),
    }
    logs = make_df(spark, "message string", [(text,) for text in expected])
    rows = templates.assign_templates(logs, templates.learn_templates(logs)).collect()
    assert {row.message: (row.template, row.parameters) for row in rows} == expected


def test_sample_logs_produce_few_templates(spark, sample):
    template_counts = (
        learning.log_templates(spark, sample.folder)
        .groupBy("template")
        .count()
        .toPandas()
    )
    assert len(template_counts) < 200 and (template_counts["count"] == 1).mean() < 0.3


def test_long_normal_trace_ranks_below_short_anomalous_trace(spark):
    paths = {f"short-{number}": ["gateway", "auth", "orders"] for number in range(600)}
    rng = np.random.default_rng(0)
    for number in range(3):
        calls = rng.choice(["auth", "cache", "disk", "queue"], 300)
        paths[f"long-{number}"] = ["gateway", *calls]
    paths["odd"] = ["gateway", "orders", "auth"]
    rows = [
        make_record(at(seconds=step), {"component": component}, trace_id=trace_id)
        for trace_id, path in paths.items()
        for step, component in enumerate(path)
    ]
    logs = make_df(spark, "stored_logs", rows)
    top_ranked_df = rank_traces(logs, templates.learn_templates(logs)).where(
        "place = 1"
    )
    assert collect_sorted_tuples(top_ranked_df.select("trace_id")) == [("odd",)]


def test_traces_deviating_from_normal_path_rank_first(spark):
    normal_path = [
        ("gateway", "request in"),
        ("auth", "token valid"),
        ("orders", "order saved"),
    ]
    paths = {f"usual-{number}": normal_path for number in range(50)}
    paths |= {"backwards": normal_path[::-1], "skips auth": normal_path[::2]}
    rows = [
        make_record(
            at(seconds=7 * step),
            {"component": component},
            trace_id=trace_id,
            message=text,
        )
        for trace_id, path in paths.items()
        for step, (component, text) in enumerate(path)
    ]
    logs = make_df(spark, "stored_logs", rows + rows[:3])
    ranked_df = rank_traces(logs, templates.learn_templates(logs))
    actual = collect_sorted_tuples(
        ranked_df.select("place", "trace_id", "odd_step_after", "odd_step_service")
    )
    assert actual[0][:2] == (1, "backwards")
    assert actual[1] == (2, "skips auth", "shop/gateway", "shop/orders")
    assert [row[0] for row in actual[2:]] == [3] * 50


def test_every_trace_is_ranked_by_score(spark, tables):
    ranked_pdf = pd.DataFrame(
        collect_dicts(learning.trace_anomalies(spark, tables.folder))
    )
    traces = tables.rows("SELECT DISTINCT trace_id FROM logs WHERE trace_id <> ''")
    assert sorted(ranked_pdf.trace_id) == sorted(row["trace_id"] for row in traces)
    assert (
        ranked_pdf.place == ranked_pdf.score.rank(method="min", ascending=False)
    ).all()


def test_failing_callee_ranks_above_caller_and_background_errors(spark):
    def make_error(
        timestamp,
        project,
        component,
        text,
        trace_id=None,
        span_id=None,
        parent_span=None,
    ):
        labels = {"component": component, "version": "2", "parent_span": parent_span}
        fields = dict(
            project_id=project, message=text, trace_id=trace_id, span_id=span_id
        )
        return make_record(timestamp, labels, severity="ERROR", **fields)

    rows = [
        make_error(at(seconds=30 * n), "shop", "mailer", "bounce")
        for n in range(-6000, 20)
    ]
    rows.append(make_record(at(days=-2), {"component": "api", "version": "2"}))
    for n in range(15):
        rows.append(
            make_error(at(seconds=n), "shop", "api", "upstream failed", f"t{n}", "a")
        )
        rows.append(
            make_error(
                at(seconds=n), "bank", "ledger", f"lock {n} lost", f"t{n}", "b", "a"
            )
        )
    metric_points = [
        (
            1,
            "bank",
            "gce_instance",
            "cpu_load",
            at(minutes=n),
            0.9 if n >= -5 else 0.2,
            None,
        )
        for n in range(-300, 10)
    ]
    ranked_df = rank_root_causes(
        make_df(spark, "stored_logs", rows),
        make_df(spark, "metric_points", metric_points),
        make_df(spark, "outage_reports", [(1, "shop", at(), at(minutes=10))]),
    )
    top_ranked_df = ranked_df.where("place = 1").select(
        "suspect", "fresh_release", "metric_strain"
    )
    assert collect_sorted_tuples(top_ranked_df) == [
        ("ledger", False, 1),
        ("ledger@2", True, 1),
        ("lock # lost", False, 1),
    ]


def test_late_hotfix_ranks_below_failing_release(spark):
    rows = [
        make_record(
            at(minutes=minute, seconds=n), {"component": "api", "version": version}
        )
        | {"severity": "ERROR"}
        for version, minute, num_errors in (("1", 0, 15), ("2", 50, 10))
        for n in range(num_errors)
    ]
    rows.append(make_record(at(days=-9), {"component": "api", "version": "1"}))
    reports = [(1, "shop", at(), at(hours=1)), (2, "quiet", at(), None)]
    ranked_df = rank_root_causes(
        make_df(spark, "stored_logs", rows),
        make_df(spark, "metric_points", []),
        make_df(spark, "outage_reports", reports),
    ).where("kind IN ('release', 'no_evidence')")
    result = ranked_df.select(
        "outage_id", "place", "suspect", "fresh_release", "delay_s"
    )
    assert collect_sorted_tuples(result) == [
        (1, 1, "api@1", False, 0),
        (1, 2, "api@2", False, 3000),
        (2, 1, None, None, None),
    ]


def test_root_cause_scores_are_finite_and_descending(spark, tables):
    scores = defaultdict(list)
    ranked_df = learning.root_cause_ranking(spark, tables.folder)
    for outage_id, kind, rank, _, _, score, *_ in collect_sorted_tuples(ranked_df):
        scores[outage_id, kind].append(score)
        assert rank == len(scores[outage_id, kind]) <= 5
        assert score == 0 if kind == "no_evidence" else 0 < score < math.inf
    reports = tables.rows("SELECT outage_id FROM outage_reports")
    assert {outage_id for outage_id, _ in scores} == {
        row["outage_id"] for row in reports
    }
    assert scores and all(
        group_scores == sorted(group_scores, reverse=True)
        for group_scores in scores.values()
    )
