"""Unsupervised analysis of sensor data: correlation groups, cross-calibration, clustering and PCA."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.readings import (
    has_valid_humidity,
    has_valid_pressure,
    has_valid_temperature,
)
from fleetgauge.operators.clustering import kmeans
from fleetgauge.operators.correlation import pearson_pairs
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.operators.offsets import fit_offsets
from fleetgauge.operators.similarity import CorrelationCriteria, find_correlated_groups
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sinks.results import store_result
from fleetgauge.workspace import materialize, new_run_dir

CORRELATION_CRITERIA = CorrelationCriteria(
    min_shared=24, min_span=1e-6, min_correlation=0.95
)

OFFSET_PRECISION_DEGREES = 0.001

BLOCK_HOURS = 4
N_CLUSTERS = 5

CLIMATE_COLUMNS = ("temperature", "humidity", "pressure")


def correlated_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's sensors by hourly temperature correlation to identify redundant and isolated sensors."""
    fleet = Fleet(spark, data_dir)
    groups = find_correlated_groups(
        fleet.hourly_means_by_site(),
        "site_id",
        "sensor_id",
        "hour",
        "temperature",
        CORRELATION_CRITERIA,
    )
    group_sizes = materialize(
        groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return (
        fleet.sensors("site_id")
        .join(
            skew_aware_join(groups, group_sizes, ["group_id"], "inner"),
            "sensor_id",
            "left",
        )
        .fillna({"n_links": 0, "group_size": 1})
        .select(
            "sensor_id",
            "site_id",
            "n_links",
            F.coalesce("group_id", "sensor_id").alias("group_id"),
            "group_size",
        )
    )


def cross_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's constant offset jointly with its site's hourly temperature, over the hours it covers."""
    hourly_means = Fleet(spark, data_dir).hourly_means_by_site()
    return fit_offsets(
        hourly_means,
        "site_id",
        "sensor_id",
        "hour",
        "temperature",
        OFFSET_PRECISION_DEGREES,
    ).select(
        "sensor_id",
        "site_id",
        F.col("n").alias("n_hours"),
        F.col("offset").alias("sensor_offset"),
    )


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sensors' daily temperature profiles by shape; a large ``distance`` indicates an outlier."""
    return run_profile_clustering(
        Fleet(spark, data_dir), new_run_dir(spark, "cluster-centres")
    )


def run_profile_clustering(fleet: Fleet, output: str) -> DataFrame:
    """Write the centroids to ``<output>/centres`` and return the cluster assignment for each sensor and day.

    A profile is a day's six four-hour averages, mean-centred. Days with an empty block are excluded.
    """
    keys = ["sensor_id", "event_date"]
    block_index = F.floor(F.hour("event_ts") / BLOCK_HOURS)
    features = [f"block_{i}" for i in range(24 // BLOCK_HOURS)]
    profiles = (
        fleet.timed_temperatures()
        .distinct()
        .groupBy("sensor_id", F.to_date("event_ts").alias("event_date"))
        .agg(
            *(
                F.avg(F.when(block_index == i, F.col("temperature"))).alias(name)
                for i, name in enumerate(features)
            )
        )
        .dropna()
    )
    daily_mean = sum(map(F.col, features)) / len(features)
    clustered = kmeans(
        profiles.withColumns({name: F.col(name) - daily_mean for name in features}),
        keys,
        features,
        N_CLUSTERS,
    )

    cluster_means = clustered.groupBy("cluster_id").agg(
        F.array(*map(F.avg, features)).alias("centre")
    )
    centroids = store_result(cluster_means, f"{output}/centres")
    distance = F.sqrt(
        sum(
            F.pow(F.col(name) - F.col("centre")[i], 2)
            for i, name in enumerate(features)
        )
    )
    # Safe to broadcast: there are at most N_CLUSTERS centroids.
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        *keys, "cluster_id", distance.alias("distance")
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the standardized climate metrics to quantify their shared variance.

    Spark aggregates the readings into three correlations; only that small matrix is decomposed on the driver.
    """
    is_valid = has_valid_temperature() & has_valid_humidity() & has_valid_pressure()
    pairs = pearson_pairs(
        Fleet(spark, data_dir).unique_readings(*CLIMATE_COLUMNS, where=is_valid),
        CLIMATE_COLUMNS,
    ).collect()
    corr_matrix = np.identity(len(CLIMATE_COLUMNS))
    for pair in pairs:
        i = CLIMATE_COLUMNS.index(pair.metric_a)
        j = CLIMATE_COLUMNS.index(pair.metric_b)
        corr_matrix[i, j] = corr_matrix[j, i] = pair.pearson or 0.0

    ascending_values, ascending_vectors = np.linalg.eigh(corr_matrix)
    eigenvalues, eigenvectors = ascending_values[::-1], ascending_vectors.T[::-1]
    eigenvectors = np.array(
        [vector * np.sign(vector[np.abs(vector) > 1e-12][0]) for vector in eigenvectors]
    )
    components = pa.table(
        {
            "component": np.arange(1, len(CLIMATE_COLUMNS) + 1, dtype=np.int32),
            "n": [pairs[0].n] * len(CLIMATE_COLUMNS),
            "eigenvalue": eigenvalues,
            "explained_fraction": eigenvalues / len(CLIMATE_COLUMNS),
            **{
                f"loading_{name}": loadings
                for name, loadings in zip(CLIMATE_COLUMNS, eigenvectors.T)
            },
        }
    )
    all_correlations_defined = all(pair.pearson is not None for pair in pairs)
    return spark.createDataFrame(components).filter(F.lit(all_correlations_defined))
