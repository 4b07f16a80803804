"""Cluster cities into climate types with k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import null_if_out_of_range
from skytally.session import materialize, run_concurrently

FEATURES = ("mean_temp_c", "sd_temp_c", "mean_humidity")


def compute_climate_features(readings: DataFrame, min_samples: int = 24) -> DataFrame:
    """Compute climate features for each city with enough in-range temperature and humidity values."""
    temp = null_if_out_of_range("temp_c")
    humidity = null_if_out_of_range("humidity")
    city_features = readings.groupBy("city").agg(
        F.avg(temp).alias("mean_temp_c"),
        F.stddev_pop(temp).alias("sd_temp_c"),
        F.avg(humidity).alias("mean_humidity"),
        F.least(F.count(temp), F.count(humidity)).alias("values"),
    )
    return city_features.filter(F.col("values") >= min_samples).drop("values")


def cluster_climates(
    city_features: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_no` using k-means on standardised features, keeping the lowest-cost of `num_runs` seeded runs."""
    city_features = materialize(city_features)
    if city_features.isEmpty():
        return city_features.withColumn("cluster_no", F.lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled").transform(
        city_features
    )
    scaled = (
        StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
        .fit(vectors)
        .transform(vectors)
    )
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=4,
            maxIter=100,
            tol=1e-3,
            predictionCol="cluster_no",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        city_features.sparkSession,
        *[partial(estimator.fit, scaled) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*city_features.columns, "cluster_no")
