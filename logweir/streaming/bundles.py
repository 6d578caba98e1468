"""Stateful processing of many small series, grouped into hash buckets.

Spark takes milliseconds to pass one key and its state to Python, far longer than it takes to
evaluate a short-lived series. Bucketing limits each batch to ``NUM_BUCKETS`` such calls,
regardless of the number of series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

# State is keyed by bucket, so changing this value invalidates existing checkpoints.
NUM_BUCKETS = 512


def apply_with_bucketed_state(
    df: DataFrame,
    key_schema: str,
    state_func: Callable,
    output_schema: str,
    state_schema: str,
    timeout: str,
) -> DataFrame:
    """Apply ``state_func`` once per bucket and return the key columns with its output.

    The function receives and returns the key columns as a single JSON string, ``series``, because
    pandas loses precision on integer columns that contain nulls. Its state is a single array whose
    elements hold a ``series`` key followed by the fields of ``state_schema``.
    """
    key_cols, output_cols = (
        StructType.fromDDL(schema).names for schema in (key_schema, output_schema)
    )
    return (
        df.withColumn("series", to_json(struct(*key_cols)))
        .withColumn("bundle", pmod(xxhash64("series"), lit(NUM_BUCKETS)))
        .drop(*key_cols)
        .groupBy("bundle")
        .applyInPandasWithState(
            state_func,
            outputStructType=f"series string, {output_schema}",
            stateStructType=f"members array<struct<series string, {state_schema}>>",
            outputMode="append",
            timeoutConf=timeout,
        )
        .withColumn("series", from_json("series", key_schema))
        .select("series.*", *output_cols)
    )


def iter_series(pdf: pd.DataFrame, *columns: str) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each series key in a bucket, with its rows as sorted tuples of ``columns``."""
    codes, keys = pd.factorize(pdf["series"])
    order = codes.argsort()
    rows = zip(*(pdf[name].to_numpy()[order].tolist() for name in columns))
    for key, row_count in zip(keys, np.bincount(codes)):
        yield key, sorted(islice(rows, row_count))
