"""Cluster days by cloud cover profile using Lloyd's k-means.

Clusters are initialised from quantile buckets of mean cloud cover. This makes runs
deterministic, and no iteration can make the fit worse than the initial one.
Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sunledger.models.day_profiles import (
    PROFILE_HOURS,
    build_day_profiles,
    aggregate_profile,
)
from sunledger.operators.history import current_history
from sunledger.operators.sketches import quantile_bucket
from sunledger.sources.workspace import materialize

# Converged when at most this fraction of days is closer to another cluster's centroid.
REASSIGNED_FRACTION_THRESHOLD = 0.01
# The last iteration accepts up to TOLERATED_FRACTION instead, and raises an error above that.
MAX_ITERATIONS = 100
TOLERATED_FRACTION = 0.05

Profile = Sequence[float]


def cluster_day_types(
    history_hours: DataFrame, types: int = 5
) -> tuple[DataFrame, list[Profile]]:
    """Return each day's `day_type` (clear to overcast) and centroid `distance`, plus the centroids."""
    mean_cloud = (
        F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / PROFILE_HOURS
    )
    profiles = build_day_profiles(
        current_history(history_hours, ["cloudcover"]), "cloudcover"
    )
    days = materialize(profiles.withColumn("mean_cloud", mean_cloud))

    assignment = quantile_bucket(days, "mean_cloud", types)
    clusters = _summarise(days, assignment, assignment)
    for iteration in count(1) if clusters else ():
        centroids = _fill_empty_cluster(
            days, assignment, {c.group: c.mean for c in clusters}, types
        )
        new_assignment = _nearest_centroid(centroids)
        new_clusters = _summarise(days, new_assignment, assignment)
        reassigned_fraction = sum(c.arrived for c in new_clusters) / sum(
            c.days for c in new_clusters
        )
        threshold = (
            REASSIGNED_FRACTION_THRESHOLD
            if iteration < MAX_ITERATIONS
            else TOLERATED_FRACTION
        )
        if reassigned_fraction <= threshold and len(centroids) == len(clusters):
            break
        if iteration >= MAX_ITERATIONS:
            raise RuntimeError(
                f"{reassigned_fraction:.0%} of days have not settled after {iteration} steps"
            )
        assignment, clusters = new_assignment, new_clusters

    sorted_clusters = sorted(clusters, key=lambda c: (sum(c.mean), c.mean))
    sorted_centroids = [c.mean for c in sorted_clusters]
    cluster_order = F.lit([c.group for c in sorted_clusters]).cast("array<int>")
    squared_distances = F.array(*map(_squared_distance, sorted_centroids)).cast(
        "array<double>"
    )
    labelled = days.withColumn(
        "day_type", (F.array_position(cluster_order, assignment) - 1).cast("int")
    )
    labelled = labelled.withColumn(
        "distance", F.sqrt(F.get(squared_distances, "day_type"))
    )
    return labelled.drop("profile"), sorted_centroids


def _summarise(
    days: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    """Collect each non-empty cluster's size, reassigned day count (`arrived`) and centroid."""
    return (
        days.select(
            "profile", assignment.alias("group"), previous_assignment.alias("previous")
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("group") != F.col("previous")).alias("arrived"),
            aggregate_profile("avg").alias("mean"),
        )
        .collect()
    )


def _fill_empty_cluster(
    days: DataFrame,
    assignment: Column,
    centroids: dict[int, Profile],
    num_clusters: int,
) -> dict[int, Profile]:
    """Reseed one empty cluster, if any, by splitting the largest cluster with distinct profiles."""
    if len(centroids) == num_clusters:
        return centroids
    to_split = (
        days.groupBy(assignment.alias("group"))
        .agg(
            F.count("*").alias("days"),
            F.min("profile").alias("low"),
            F.max("profile").alias("high"),
        )
        .filter(F.col("low") != F.col("high"))
        .orderBy(F.desc("days"), "group")
        .first()
    )
    if to_split is None:
        return centroids
    empty_cluster_id = min(set(range(num_clusters)) - set(centroids))
    return {**centroids, to_split.group: to_split.low, empty_cluster_id: to_split.high}


def _nearest_centroid(centroids: dict[int, Profile]) -> Column:
    candidates = [
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid in sorted(centroids.items())
    ]
    return F.array_min(F.array(*candidates))["group"]


def _squared_distance(centre: Profile) -> Column:
    literals_sql = ", ".join(f"{value!r}D" for value in centre)
    squares_sql = (
        f"zip_with(profile, array({literals_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return F.expr(f"aggregate({squares_sql}, 0D, (total, square) -> total + square)")
