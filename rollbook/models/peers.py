"""Cluster counties across all states into peer groups using the five predictors of the capacity formula."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from rollbook.functions.conditions import all_present
from rollbook.functions.numbers import sum_expressions
from rollbook.models.capacity import MODEL
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import with_single_row
from rollbook.operators.least_squares import vector
from rollbook.reports.panel import PANEL_KEY
from rollbook.session import materialize

MAX_CLUSTERS = 8

# Training stops once no centroid moves more than this many standard deviations.
CENTRE_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def peer_clusters(
    counties: DataFrame, max_clusters: int = MAX_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each county's k-means ``cluster`` and its ``distance`` to the centroid, in standard deviations."""
    features_df = _standardise_features(
        materialize(counties.filter(all_present(MODEL.predictors)))
    )
    k = features_df.select("features").distinct().limit(max_clusters).count()
    if k < 2:
        clustered_df = project(features_df, "*", cluster="0")
    else:
        # Training fails if initialisation finds fewer than k centroids, and each step only guarantees one.
        kmeans = KMeans(
            k=k, initSteps=k, seed=seed, tol=CENTRE_TOLERANCE, maxIter=MAX_ITERATIONS
        )
        clustered_df = (
            kmeans.setPredictionCol("cluster").fit(features_df).transform(features_df)
        )

    feature_indices = range(len(MODEL.predictors))
    centroids = aggregate(
        clustered_df.groupBy("cluster"),
        centre=vector([f"avg(features[{j}])" for j in feature_indices]),
    )
    centroid_map = aggregate(
        centroids, centres="map_from_entries(collect_list(struct(cluster, centre)))"
    )
    squared_diffs = (
        f"pow(features[{j}] - centres[cluster][{j}], 2)" for j in feature_indices
    )
    return project(
        with_single_row(clustered_df, centroid_map, ["centres"]),
        *PANEL_KEY,
        "cluster",
        distance=f"sqrt({sum_expressions(squared_diffs)})",
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    feature_stats = aggregate(
        df,
        means=vector([f"avg({name})" for name in MODEL.predictors]),
        spreads=vector(
            [
                f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
                for name in MODEL.predictors
            ]
        ),
    )
    z_scores = [
        f"coalesce(try_divide({name} - means[{j}], spreads[{j}]), 0)"
        for j, name in enumerate(MODEL.predictors)
    ]
    return materialize(
        project(
            with_single_row(df, feature_stats, feature_stats.columns),
            *PANEL_KEY,
            features=vector(z_scores),
        )
    )
