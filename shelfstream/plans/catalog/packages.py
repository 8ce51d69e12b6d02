"""Shipping weight imputation and size clustering based on package dimensions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.catalog.items import get_latest_items
from shelfstream.catalog.schema import MEASUREMENT_FIELDS, DIMENSION_FIELDS
from shelfstream.functions.numbers import positive_or_null
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize, materialize_measured

_SORTED_DIMENSIONS = ["long", "middle", "short"]


def get_measured_packages(item_rows: DataFrame) -> DataFrame:
    """Return the current items with three valid dimensions, setting invalid weights to null."""
    items = get_latest_items(item_rows, MEASUREMENT_FIELDS)
    cleaned = items.select(
        "_id", *(positive_or_null(name).alias(name) for name in MEASUREMENT_FIELDS)
    )
    return cleaned.dropna(subset=DIMENSION_FIELDS)


def estimate_shipping_weights(item_rows: DataFrame) -> DataFrame:
    """Predict each package's weight from its dimensions and use it to impute missing weights."""
    packages = materialize(get_measured_packages(item_rows))
    predicted = _fit_weight_model(packages.filter("weightInLbs IS NOT NULL"))
    return packages.select(
        "_id",
        F.isnull("weightInLbs").alias("imputed"),
        predicted.alias("predicted_lbs"),
        F.coalesce("weightInLbs", predicted).alias("shipping_lbs"),
    )


def impute_shipping_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid weights using a regression on package dimensions."""
    return estimate_shipping_weights(read_table(spark, data_dir, "item_rows"))


def assign_size_classes(
    item_rows: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each package with its sorted dimensions and nearest cluster center.

    K-means runs on log dimensions, so distances reflect ratios rather than absolute differences.
    Each distinct size is one weighted point. Classes are numbered by ascending volume.
    """
    sorted_dims = F.sort_array(F.array(*DIMENSION_FIELDS), asc=False).alias("sides")
    packages = materialize(get_measured_packages(item_rows).select("_id", sorted_dims))
    points = packages.withColumn(
        "point", F.expr("array(ln(sides[0]), ln(sides[1]), ln(sides[2]))")
    )
    centers = F.lit(sorted(_fit_cluster_centers(points, num_clusters, seed), key=sum))
    squared_distance = " + ".join(
        f"pow(point[{i}] - center[{i}], 2)" for i in range(len(DIMENSION_FIELDS))
    )
    return (
        points.withColumn("centers", centers.cast("array<array<double>>"))
        .withColumn(
            "distances", F.expr(f"transform(centers, center -> {squared_distance})")
        )
        .selectExpr(
            "*",
            "int(array_position(distances, array_min(distances))) - 1 AS size_class",
        )
        .selectExpr(
            "_id",
            *(f"sides[{i}] AS {dim}_side" for i, dim in enumerate(_SORTED_DIMENSIONS)),
            "size_class",
            *(
                f"centers[size_class][{i}] AS center_{dim}"
                for i, dim in enumerate(_SORTED_DIMENSIONS)
            ),
        )
    )


def cluster_package_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current items into eight size classes by package dimensions."""
    return assign_size_classes(read_table(spark, data_dir, "item_rows"))


def _fit_weight_model(train_df: DataFrame) -> Column:
    """Fit a log-log least squares model and return the predicted weight (null for empty input).

    A single aggregation computes the means and covariances needed for the fit.
    """
    log_weight, *log_dims = log_cols = [F.ln(name) for name in MEASUREMENT_FIELDS]
    means, feature_cov, target_cov = train_df.select(
        F.array(*map(F.avg, log_cols)),
        F.array(
            *(
                F.array(*(F.covar_pop(dim, other) for other in log_dims))
                for dim in log_dims
            )
        ),
        F.array(*(F.covar_pop(dim, log_weight) for dim in log_dims)),
    ).first()
    mean_log_weight, *mean_log_dims = means
    if mean_log_weight is None:
        return F.lit(None).cast("double")
    coefficients = np.linalg.lstsq(feature_cov, target_cov, rcond=None)[0].tolist()
    terms = (
        coef * (dim - mean)
        for coef, dim, mean in zip(coefficients, log_dims, mean_log_dims)
    )
    return F.exp(sum(terms, mean_log_weight))


def _fit_cluster_centers(
    points: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return ``num_clusters`` k-means centers, or the distinct points if there are fewer."""
    point_counts, metrics = materialize_measured(points.groupBy("point").count())
    if metrics["rows"] <= num_clusters:
        return [row.point for row in point_counts.head(num_clusters)]
    vectors = point_counts.withColumn("features", array_to_vector(F.col("point")))
    kmeans = KMeans(k=num_clusters, weightCol="count", seed=seed, tol=0.01)
    centers = kmeans.fit(vectors).clusterCenters()
    if len(centers) < num_clusters:
        # The default k-means|| initialization samples too few centers when outliers dominate.
        centers = kmeans.setInitMode("random").fit(vectors).clusterCenters()
    return [center.tolist() for center in centers]
