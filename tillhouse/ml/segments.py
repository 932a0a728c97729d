"""Cluster customers into value segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.storage.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "spend")
KMEANS_RUNS = 3


def assign_value_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to purchase profiles, numbered in ascending order of mean spend.

    The three RFM measures are log-transformed and standardized, so that neither their scales nor a
    few very large accounts dominate the clustering.
    """
    profiles = materialize(profiles)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    means, stddevs = profiles.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return profiles.withColumn("segment", lit(1).cast("bigint"))

    standardized = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*standardized)))
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for attempt in range(KMEANS_RUNS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            maxIter=40,
            tol=1e-2,
            predictionCol="cluster",
        ).fit(features_df)
        clustered = model.transform(features_df)
        mean_spends = (
            clustered.groupBy("cluster").agg(avg("spend").alias("spend")).collect()
        )
        if len(mean_spends) == num_segments:
            break

    sorted_clusters = [
        row.cluster
        for row in sorted(mean_spends, key=lambda row: (row.spend, row.cluster))
    ]
    return clustered.select(
        *profiles.columns,
        array_position(lit(sorted_clusters), col("cluster")).alias("segment")
    )
