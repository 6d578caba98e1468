"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

logger = logging.getLogger(__name__)


def report_model_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's held-out metrics and write them as JSON to ``<output_dir>/quality``."""
    logger.info("Held-out quality of %s: %s", output_dir, dict(metrics))
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    spark.range(0, 1, 1, 1).select(*columns).write.json(f"{output_dir}/quality")
