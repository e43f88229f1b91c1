"""K-means clustering of rows."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.numeric import (
    as_double,
    finite_or_null,
    safe_divide,
    sample_variance,
)
from tallywell.workspace import collect_single_row

# K-means has converged once no centroid moves more than this many standard deviations.
CENTROID_TOLERANCE = 0.02
MAX_ITERATIONS = 50


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 1
) -> DataFrame:
    """Add a ``cluster`` column with labels from 0 to ``k - 1``.

    Features are standardised so that they have equal weight. Missing values are mean-imputed.
    """
    values = [finite_or_null(as_double(name)) for name in features]
    stats_df = df.agg(
        F.count("*"),
        F.array(*(F.avg(value) for value in values)),
        F.array(*(F.sqrt(sample_variance(value)) for value in values)),
    )
    row_count, means, stddevs = collect_single_row(stats_df)
    if row_count == 0:
        return df.withColumn("cluster", F.lit(0))
    z_scores = (
        F.zeroifnull(safe_divide(value - F.lit(mean), F.lit(stddev)))
        for value, mean, stddev in zip(values, means, stddevs)
    )
    features_df = df.withColumn("_point", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="cluster",
        k=k,
        seed=seed,
        tol=CENTROID_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        # The block solver fails if there are fewer distinct points than clusters.
        solver="row",
    )
    return kmeans.fit(features_df).transform(features_df).drop("_point")
