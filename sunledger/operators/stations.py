"""Summarise weather station usage and group locations that share stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.lists import distinct_items
from sunledger.operators.components import connected_components, relabel
from sunledger.operators.history import current_history
from sunledger.sources.workspace import scoped_materializer, materialize


def summarize_station_usage(history_hours: DataFrame) -> DataFrame:
    """Return each station's total hours, hours as sole station, location count and time range.

    A location repeats the same few station lists, so they are aggregated before being exploded.
    """
    time_range_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    sole_hours = F.when(F.size("listed") == 1, F.col("hours")).otherwise(0)
    return (
        current_history(history_hours, ["stations"])
        .groupBy("location", "stations")
        .agg(
            F.count("*").alias("hours"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("listed", distinct_items("stations"))
        .withColumn("station", F.explode("listed"))
        .groupBy("station")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum(sole_hours).alias("sole_hours"),
            F.count_distinct("location").alias("locations"),
            *time_range_aggs,
        )
    )


def find_station_sharing_groups(history_hours: DataFrame) -> DataFrame:
    """Group locations that are connected, directly or transitively, by shared stations.

    Each location gets an edge only to the first location (by name) of each of its stations,
    which yields the same connected components as linking all pairs.
    """
    station_lists = history_hours.dropna(subset="name").select(
        F.col("name").alias("location"), "stations"
    )
    station = F.explode_outer(distinct_items("stations")).alias("station")
    location_stations = materialize(
        station_lists.distinct().select("location", station).distinct()
    )
    stations = materialize(
        location_stations.dropna(subset="station")
        .groupBy("station")
        .agg(F.min("location").alias("first_user"))
    )
    edges = (
        location_stations.join(stations, "station")
        .select("location", "first_user")
        .toDF("a", "b")
    )

    # Attribute each station to its first location so that it is counted once per group.
    nodes = (
        location_stations.select("location", F.lit(0).alias("stations"))
        .union(stations.select("first_user", F.lit(1)))
        .groupBy("location")
        .agg(F.sum("stations").alias("stations"))
        .withColumn("group", F.col("location"))
    )
    with scoped_materializer() as materializer:
        members = materialize(
            relabel(nodes, "group", connected_components(edges, materializer))
        )
    groups = members.groupBy("group").agg(
        F.min("location").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("stations").alias("group_stations"),
    )
    return members.join(materialize(groups), "group").select(
        "location", "group_name", "group_size", "group_stations"
    )
