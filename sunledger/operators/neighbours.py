"""Exact k-nearest-neighbour search on the globe, avoiding all-pairs comparisons in dense areas.

Sites are indexed in a hierarchical grid of cubes whose width halves at each level. A
cube with enough sites gives an upper bound on their search radius, so each site only
searches the few surrounding cubes of that size. Dense areas use smaller cubes,
which keeps the number of comparisons per site roughly constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geometry import to_cartesian_km, great_circle_km
from sunledger.operators.newest import top_n_per_key
from sunledger.sources.workspace import materialize

# With `max_km` at 30, cubes at the finest level are 3 cm wide.
FINEST_LEVEL = 20
# Allows for floating-point error in coordinates, so a site exactly at the radius is included.
TOLERANCE_KM = 1e-8

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CUBE_KEY = ["level", "cube_x", "cube_y", "cube_z"]


def find_nearest_sites(sites: DataFrame, k: int = 3, max_km: float = 30.0) -> DataFrame:
    """Return each site's `k` nearest neighbours within `max_km`, breaking ties by name."""
    geocoded = sites.dropna(subset=_COORDINATE_COLUMNS).select(
        "location", *_COORDINATE_COLUMNS
    )
    # A point's neighbour list includes the query site itself, so it needs one extra entry.
    # Among sites with identical coordinates, only that many can ever be returned as neighbours.
    list_size = k + 1
    candidates = materialize(
        top_n_per_key(
            geocoded, _COORDINATE_COLUMNS, ["location"], list_size
        ).withColumns(to_cartesian_km(*_COORDINATE_COLUMNS))
    )
    width = max_km / F.pow(2, "level")
    cubes = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))
    )
    cubes = cubes.withColumns(
        {f"cube_{axis}": F.floor(F.col(axis) / width) for axis in _AXES}
    )

    queries = _compute_search_radii(cubes, list_size, max_km)
    radius = F.col("radius") + TOLERANCE_KM
    for axis in _AXES:
        bounds = [F.floor((F.col(axis) + sign * radius) / width) for sign in (-1, 1)]
        queries = queries.withColumn(f"cube_{axis}", F.explode(F.sequence(*bounds)))

    indexed_sites = cubes.select(
        *_CUBE_KEY,
        F.col("location").alias("neighbour"),
        F.struct(*_COORDINATE_COLUMNS).alias("at"),
    )
    distance = great_circle_km(
        *map(F.col, [*_COORDINATE_COLUMNS, "at.latitude", "at.longitude"])
    )
    nearby = (
        queries.join(indexed_sites, _CUBE_KEY)
        .select(*_COORDINATE_COLUMNS, "neighbour", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
    )
    order_cols = ["distance_km", "neighbour"]
    neighbour_lists = (
        top_n_per_key(nearby, _COORDINATE_COLUMNS, order_cols, list_size)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("nearest"))
    )

    excluding_self = F.filter(
        "nearest", lambda other: other["neighbour"] != F.col("location")
    )
    return (
        geocoded.join(materialize(neighbour_lists), _COORDINATE_COLUMNS)
        .select(
            "location",
            F.posexplode(F.slice(excluding_self, 1, k)).alias("index", "other"),
        )
        .select(
            "location",
            (F.col("index") + 1).alias("rank"),
            "other.neighbour",
            "other.distance_km",
        )
    )


def _compute_search_radii(cubes: DataFrame, list_size: int, max_km: float) -> DataFrame:
    """Compute each point's grid `level` and a `radius` covering its `list_size` nearest sites."""
    min_bounds = [F.min(axis).alias(f"min_{axis}") for axis in _AXES]
    max_bounds = [F.max(axis).alias(f"max_{axis}") for axis in _AXES]
    extents = cubes.groupBy(*_CUBE_KEY).agg(
        F.count("*").alias("sites"), *min_bounds, *max_bounds
    )
    dense_cubes = extents.filter(F.col("sites") >= list_size)

    def max_axis_distance(axis: str) -> Column:
        return F.greatest(
            F.col(axis) - F.col(f"min_{axis}"), F.col(f"max_{axis}") - F.col(axis)
        )

    max_corner_distance = F.sqrt(sum(max_axis_distance(axis) ** 2 for axis in _AXES))
    level = F.floor(
        F.log2(max_km / F.greatest("radius", F.lit(max_km / 2**FINEST_LEVEL)))
    )
    return (
        cubes.filter(F.col("rank") == 1)
        .join(materialize(dense_cubes), _CUBE_KEY, "left")
        .groupBy(*_COORDINATE_COLUMNS, *_AXES)
        .agg(F.least(F.min(max_corner_distance), F.lit(max_km)).alias("radius"))
        .withColumn("level", level.cast("int"))
    )
