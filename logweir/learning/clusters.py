"""Cluster services by their severity distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from logweir.functions.severity import CLASSES, severity_class
from logweir.operators.columns import with_labels
from logweir.scratch import materialize


def severity_distribution(logs: DataFrame) -> DataFrame:
    """Count entries with a known level per project and component, with each class's share."""
    classified = logs.withColumn("class", severity_class()).dropna(
        subset=["project_id", "class"]
    )
    shares = [
        (count_if(col("class") == name) / count("*")).alias(f"{name}_share")
        for name in CLASSES
    ]
    return (
        with_labels(classified, "component")
        .filter(col("component").isNotNull())
        .groupBy("project_id", "component")
        .agg(count("*").alias("entries"), *shares)
    )


def cluster_services(
    logs: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` to each service's severity distribution, unweighted by volume."""
    services = materialize(severity_distribution(logs))
    feature_cols = [f"{name}_share" for name in CLASSES]
    # KMeans fails unless it finds as many distinct initial centroids as there are clusters.
    num_clusters = services.select(*feature_cols).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return services.withColumn("cluster", lit(0))
    features = services.withColumn("features", array_to_vector(array(*feature_cols)))
    k_means = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
    cluster = col("prediction").alias("cluster")
    return k_means.fit(features).transform(features).select(*services.columns, cluster)
