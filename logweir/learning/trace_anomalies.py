"""Rank request traces by how anomalous their steps are.

Two Markov chains are fitted on all traces: one over services and one over message templates. A
step's surprisal is its negative log-probability, summed over both chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    desc,
    floor,
    inline,
    lit,
    log,
    struct,
    when,
)

from logweir.analysis.traces import filter_traced_logs
from logweir.functions.severity import is_error
from logweir.learning.templates import assign_templates, template_id
from logweir.operators.columns import with_labels
from logweir.operators.joins import lookup_join
from logweir.operators.sequences import with_time_blocks, with_previous_value
from logweir.scratch import materialize, materialize_with_metrics

START = "(start)"
CHAINS = ("service", "template_id")

# Pseudocount used to smooth transition probabilities toward a state's overall frequency.
PRIOR_WEIGHT = 5.0


def steps(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each trace's deduplicated entries with their ``state`` and ``previous`` state."""
    entries = assign_templates(
        with_labels(filter_traced_logs(logs), "component"), templates
    )
    state = struct(
        concat_ws("/", "project_id", "component").alias("service"),
        coalesce("template_id", lit("")).alias("template_id"),
    )
    deduplicated = entries.groupBy("trace_id", "timestamp", state.alias("state")).agg(
        bool_or(is_error()).alias("is_error")
    )
    start_state = struct(*(lit(START).alias(chain) for chain in CHAINS))
    with_blocks = with_time_blocks(materialize(deduplicated), ["trace_id"], "timestamp")
    order_cols = ["timestamp", "state"]
    block = col("block")
    with_previous = with_previous_value(
        with_blocks, ["trace_id"], order_cols, block, "state", "previous"
    )
    return with_previous.withColumn("previous", coalesce("previous", start_state)).drop(
        "block"
    )


def learn_transitions(trace_steps: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) of each ``src`` to ``dst`` transition per ``chain``.

    Counts are leave-one-out, so a transition seen only once cannot inflate its own probability.
    First steps use the reverse conditional, the probability that an occurrence of the state starts
    a trace, so that low-volume services are not penalized.
    """
    transitions = [
        struct(
            lit(chain).alias("chain"),
            col("previous")[chain].alias("src"),
            col("state")[chain].alias("dst"),
        )
        for chain in CHAINS
    ]
    counts, metrics = materialize_with_metrics(
        trace_steps.select(inline(array(*transitions)))
        .groupBy("chain", "src", "dst")
        .count(),
        steps=F.sum("count") / len(CHAINS),
    )
    src_totals = counts.groupBy("chain", "src").agg(F.sum("count").alias("leaving"))
    dst_totals = counts.groupBy("chain", "dst").agg(F.sum("count").alias("arriving"))
    is_first_step = col("src") == START
    condition_count = when(is_first_step, col("arriving")).otherwise(col("leaving"))
    outcome_count = when(is_first_step, col("leaving")).otherwise(col("arriving"))
    prior = PRIOR_WEIGHT * outcome_count / lit(metrics["steps"])
    probability = (col("count") - 1 + prior) / (condition_count - 1 + PRIOR_WEIGHT)
    return (
        counts.join(src_totals, ["chain", "src"])
        .join(dst_totals, ["chain", "dst"])
        .select("chain", "src", "dst", (-log(probability)).alias("surprise"))
    )


def rank_traces(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each trace with its ``score``, 1-based rank (``place``) and most anomalous step.

    The score is the sum of two terms, each relative to the global mean surprisal: the trace's mean
    surprisal, and its maximum surprisal corrected for the number of steps. Neither grows with trace
    length, so a long normal trace ranks below a short anomalous one. Ties share a rank.
    """
    scored_steps = materialize(steps(logs, templates))
    transitions = materialize(learn_transitions(scored_steps))
    scored_steps = scored_steps.withColumn("total", lit(0.0))
    for chain in CHAINS:
        join_keys = {"src": col("previous")[chain], "dst": col("state")[chain]}
        chain_transitions = transitions.filter(col("chain") == chain).drop("chain")
        scored_steps = (
            lookup_join(
                scored_steps.withColumns(join_keys), chain_transitions, list(join_keys)
            )
            .withColumn("total", col("total") + col("surprise"))
            .drop("surprise")
        )
    global_mean = scored_steps.agg(avg("total")).first()[0] or 0.0
    excess_surprisal = (
        avg("total") + F.max("total") - log(F.count("*")) - 2 * global_mean
    )
    top_anomaly = F.max(struct("total", "timestamp", "previous", "state"))
    traces = scored_steps.groupBy("trace_id").agg(
        F.round(excess_surprisal, 3).alias("score"),
        F.count("*").alias("steps"),
        count_if("is_error").alias("errors"),
        F.min("timestamp").alias("started_at"),
        top_anomaly["timestamp"].alias("odd_step_at"),
        top_anomaly["previous"]["service"].alias("odd_step_after"),
        top_anomaly["state"]["service"].alias("odd_step_service"),
        top_anomaly["state"]["template_id"].alias("odd_step_template_id"),
    )
    distinct_templates = templates.select(template_id(), "template").distinct()
    template_lookup = distinct_templates.toDF(
        "odd_step_template_id", "odd_step_template"
    )
    ranked = _with_rank(materialize(traces))
    return lookup_join(
        ranked, template_lookup, ["odd_step_template_id"], "left"
    ).select(*ranked.columns, "odd_step_template")


def _with_rank(traces: DataFrame) -> DataFrame:
    """Rank traces by descending score, sorting only the score histogram to avoid a global sort."""
    histogram = traces.groupBy("score").count().withColumn("band", floor("score"))
    band_counts = sorted(histogram.groupBy("band").sum("count").collect(), reverse=True)
    offset_entries, running_total = [], 0
    for band, count in band_counts:
        offset_entries += [lit(band).cast("long"), lit(running_total).cast("long")]
        running_total += count
    band_window = Window.partitionBy("band").orderBy(desc("score"))
    band_offset = create_map(*offset_entries).cast("map<bigint,bigint>")[col("band")]
    rank = band_offset + F.sum("count").over(band_window) - col("count") + 1
    score_ranks = histogram.select("score", rank.alias("place"))
    return lookup_join(traces, score_ranks, ["score"]).select("place", *traces.columns)
