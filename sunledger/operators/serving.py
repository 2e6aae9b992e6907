"""Serve requests from stored data to avoid paid API calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.forecasts import (
    SNAPSHOT_KEY,
    get_snapshot_rows,
    count_snapshot_rows,
)
from sunledger.operators.history import current_history
from sunledger.operators.ordered import OrderedGroups, max_aggregate
from sunledger.operators.pruning import (
    compute_covering_periods,
    filter_by_periods,
    bloom_filter_by_keys,
)
from sunledger.operators.requests import filter_valid_ranges
from sunledger.operators.skew import salted_join
from sunledger.schema import HOUR_KEYS, PREDICTORS
from sunledger.sources.workspace import materialize


def filter_site_dates(
    requests: DataFrame, history_hours: DataFrame, columns: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return the history hours for each request's location and inclusive date range.

    Each range is exploded into dates, making this an equi-join on location and date
    that spreads a hot location across partitions; heavily requested days are also
    salted. Ranges are first clipped to the span of the history, which keeps
    far-future end dates cheap.

    History is scanned only for the requested periods, and unrequested location-days are
    pruned before deduplication, so they are never shuffled.
    """
    ranges = filter_valid_ranges(requests)
    day = F.to_date("datetime")
    pruned_history = filter_by_periods(
        history_hours, "datetime", compute_covering_periods(ranges)
    )
    min_date, max_date = pruned_history.agg(F.min(day), F.max(day)).first()
    min_date = F.lit(min_date).cast("date")
    max_date = F.lit(max_date).cast("date")
    dates = F.sequence(
        F.greatest("start_date", min_date), F.least("end_date", max_date)
    )
    request_dates = ranges.filter(
        (F.col("start_date") <= max_date) & (F.col("end_date") >= min_date)
    ).select("request_id", "location", F.explode(dates).alias("date"))
    key_counts = materialize(request_dates.groupBy("location", "date").count())
    pruned_history = bloom_filter_by_keys(
        pruned_history, ["name", day], key_counts.drop("count")
    )
    history = current_history(pruned_history, ["row_id", *columns]).withColumn(
        "date", F.to_date("ts")
    )
    joined = salted_join(
        request_dates, history, ["location", "date"], counts=key_counts
    )
    return joined.select("request_id", "ts", "location", "row_id", *columns)


def join_snapshot_as_of(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the `issued_at` and `snapshot_id` of the latest snapshot as of each request's time.

    Requests and snapshots are unioned into one timeline per location, which avoids
    joining each request to all of its location's snapshots.
    """

    def build_sort_key(
        timestamp_col: str, is_request: bool, tie_breaker: str
    ) -> Column:
        return F.struct(
            F.col(timestamp_col).alias("at"),
            F.lit(is_request).alias("asks"),
            F.col(tie_breaker).alias("id"),
        )

    snapshot_events = snapshots.select(
        "location",
        build_sort_key("issued_at", False, "snapshot_id").alias("moment"),
        F.struct("issued_at", "snapshot_id").alias("snapshot"),
    )
    request_events = requests.withColumn(
        "moment", build_sort_key("requested_at", True, "request_id")
    )
    timeline = materialize(
        request_events.unionByName(snapshot_events, allowMissingColumns=True)
    )
    return (
        OrderedGroups.measure(timeline, ["location"], "moment")
        .fold_earlier_rows(timeline, in_force=max_aggregate(F.col("snapshot")))
        .filter(F.col("moment.asks") & F.col("in_force").isNotNull())
        .select(*requests.columns, "in_force.*")
    )


def select_elements(requests: DataFrame, forecast_hours: DataFrame) -> DataFrame:
    """Serve each request from the latest snapshot as of its time; unrequested elements are null."""
    snapshot_sizes = materialize(count_snapshot_rows(forecast_hours))
    matched_requests = materialize(
        join_snapshot_as_of(filter_valid_ranges(requests), snapshot_sizes)
    )
    requested_elements = F.col("elements")
    element_mask = F.transform(
        F.lit(list(HOUR_KEYS)),
        lambda name: requested_elements.isNull()
        | F.array_contains(requested_elements, name),
    )
    hours = get_snapshot_rows(
        forecast_hours,
        matched_requests.select(*SNAPSHOT_KEY).distinct(),
        snapshot_sizes,
    )
    return (
        salted_join(
            matched_requests.withColumn("wanted", element_mask),
            hours,
            SNAPSHOT_KEY,
            spread_by=["request_id"],
        )
        .filter(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .selectExpr(
            "request_id",
            "pos",
            "snapshot_id",
            "date",
            "time",
            *[
                f"if(wanted[{i}], {name}, null) AS {name}"
                for i, name in enumerate(HOUR_KEYS)
            ],
        )
    )
