"""Cluster customers by their shares of undated, overdue and uncollected lines."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.operators.book import count_lines
from orderwatch.operators.confirmations import is_confirmed, is_forgotten
from orderwatch.operators.focus import is_overdue
from orderwatch.rules import DEFAULT_RULES, Rules
from orderwatch.storage.scratch import materialize

_MAX_INIT_ATTEMPTS = 50


def segment_customers(
    book: DataFrame, num_segments: int = 4, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer with its three line shares and its k-means ``segment``.

    ``book`` must have the reference date columns. Customers are weighted equally, and no segment is empty
    if there are at least ``num_segments`` distinct points.
    """
    share_conditions = {
        "undated_share": ~is_confirmed(),
        "overdue_share": is_overdue(rules),
        "forgotten_share": is_forgotten(),
    }
    shares = [
        (count_lines(book, condition) / count_lines(book)).alias(name)
        for name, condition in share_conditions.items()
    ]
    customers = materialize(
        book.groupBy("sold_to_party").agg(
            count_lines(book).alias("line_count"), *shares
        )
    )

    features = array_to_vector(F.array(*share_conditions))
    points = customers.groupBy(*share_conditions).agg(F.count("*").alias("customers"))
    points = materialize(points.withColumn("features", features))
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return customers.withColumn("segment", F.lit(0))
    return (
        _fit_kmeans(points, num_clusters)
        .transform(customers.withColumn("features", features))
        .drop("features")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with random initialisation if any cluster ends up empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="customers",
        predictionCol="segment",
        maxIter=200,
        tol=1e-6,
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"no start out of {_MAX_INIT_ATTEMPTS} filled all {num_clusters} segments"
    )
