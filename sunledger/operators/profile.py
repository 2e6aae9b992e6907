"""Profile and compare the schemas and non-null counts of history and forecast data."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.names import named

# An export starts with the location and timestamp columns; the rest are value columns.
NUM_KEY_COLUMNS = 2


def select_value_columns(df: DataFrame, skip: int = NUM_KEY_COLUMNS) -> DataFrame:
    """Select all but the first `skip` columns, regardless of their names."""
    return df.select(*map(named, df.columns[skip:]))


def profile_columns(
    df: DataFrame,
    subset: Collection[str] | None = None,
    known: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the position, type and non-null count of all columns, or a `subset`, in one scan.

    Columns with a precomputed count in `known` (e.g. from Parquet footers) are not read.
    """
    names, types = map(list, zip(*df.dtypes))
    positions = [i for i, name in enumerate(names) if subset is None or name in subset]
    counts = _non_null_counts([names[i] for i in positions], known)
    position = F.lit(positions).cast("array<int>")[F.col("index")]
    return (
        df.agg(F.count("*").alias("row_count"), counts.alias("counts"))
        .select("row_count", F.posexplode("counts").alias("index", "non_null"))
        .select(
            F.lit(names)[position].alias("column_name"),
            position.alias("position"),
            F.lit(types)[position].alias("data_type"),
            "row_count",
            "non_null",
        )
    )


def match_columns(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Label each history value column as `shared` with forecasts or `missing`, per location.

    `history` has the export schema, with its location in `name`. A column is shared
    if `forecast` has a column with exactly the same name, even if it is all null.
    """
    value_columns = select_value_columns(history).columns
    shared_columns = [name for name in value_columns if name in forecast.columns]

    def count_by_location(
        df: DataFrame, location_col: str, columns: list[str], side: str
    ) -> DataFrame:
        counts = F.map_from_arrays(
            F.lit(columns).cast("array<string>"), _non_null_counts(columns)
        )
        return df.groupBy(F.col(location_col).alias("location")).agg(counts.alias(side))

    name = F.col("column_name")
    is_shared = name.isin(shared_columns)
    return (
        count_by_location(
            history.dropna(subset="name"), "name", value_columns, "history"
        )
        .join(
            count_by_location(forecast, "location", shared_columns, "forecast"),
            "location",
            "left",
        )
        .select(
            "*", F.posexplode("history").alias("index", "column_name", "history_values")
        )
        .select(
            "location",
            name,
            (F.col("index") + NUM_KEY_COLUMNS).alias("position"),
            F.when(is_shared, "shared").otherwise("missing").alias("status"),
            "history_values",
            F.when(is_shared, F.zeroifnull(F.col("forecast")[name])).alias(
                "forecast_values"
            ),
        )
    )


def find_missing_columns(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Profile the history value columns missing from `forecast`. Matching is case-sensitive."""
    return profile_columns(
        history, set(history.columns[NUM_KEY_COLUMNS:]) - set(forecast.columns)
    )


def find_shared_columns(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return the history value columns also in `forecast`, with both types and non-null counts."""
    shared_columns = set(history.columns[NUM_KEY_COLUMNS:]) & set(forecast.columns)

    def profile_side(df: DataFrame, prefix: str) -> DataFrame:
        renames = {"data_type": f"{prefix}_type", "non_null": f"{prefix}_values"}
        return (
            profile_columns(df, shared_columns)
            .drop("row_count")
            .withColumnsRenamed(renames)
        )

    return profile_side(history, "history").join(
        profile_side(forecast, "forecast").drop("position"), "column_name"
    )


def _non_null_counts(
    columns: Sequence[str], known: Mapping[str, int] | None = None
) -> Column:
    known = known or {}
    counts = (
        F.lit(known[name]) if name in known else F.count(named(name))
        for name in columns
    )
    return F.array(*counts).cast("array<bigint>")
