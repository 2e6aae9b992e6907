"""Streaming sinks for forecast rows."""

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import to_epoch_hour, hours_between
from sunledger.functions.lists import union_of
from sunledger.models.regression import predict
from sunledger.operators.forecasts import (
    ISSUE_ORDER,
    OBSERVED_FIRST_ORDER,
    ROW_KEY,
    SNAPSHOT_KEY,
    forecast_hour,
    select_issued_hours,
    lead_days,
)
from sunledger.operators.history import HOUR_KEY, add_hour_key
from sunledger.operators.newest import top_n_per_key
from sunledger.operators.requests import MIN_HOURS_PER_FULL_DAY
from sunledger.operators.skew import salted_join
from sunledger.schema import PREDICTORS
from sunledger.sources.versioned import VersionedTable
from sunledger.sources.workspace import materialized
from sunledger.streaming.ledger import deduplicate_batch


class CurrentForecast:
    """Upserts one row per location and hour, preferring an observation to the latest forecast."""

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/current_forecast"
        self.hours = VersionedTable(spark, path, "ts", HOUR_KEY, OBSERVED_FIRST_ORDER)

    def __call__(self, forecast_hours: DataFrame, batch: int) -> None:
        self.hours.add(select_issued_hours(forecast_hours, ["source", *PREDICTORS]))


class PowerForecast:
    """Upserts the predicted output fraction per location and hour, using the latest forecast."""

    COLUMNS = (*SNAPSHOT_KEY, "pos", "date", "time", *PREDICTORS)

    def __init__(self, spark: SparkSession, folder: str, model: SQLTransformer):
        path = f"{folder}/predictions"
        self.predictions = VersionedTable(spark, path, "ts", HOUR_KEY, ISSUE_ORDER)
        self._model = model

    def __call__(self, forecast_hours: DataFrame, batch: int) -> None:
        scored_df = predict(
            self._model, select_issued_hours(forecast_hours, PREDICTORS)
        )
        self.predictions.add(scored_df.drop(*PREDICTORS))


class SolarOutlook:
    """Maintains forecast daily insolation per location from its two latest complete snapshots.

    Each day of a snapshot is stored as a set of hours, so partial and duplicate
    deliveries merge correctly.
    """

    COLUMNS = (*SNAPSHOT_KEY, "pos", "date", "solarradiation")

    def __init__(self, spark: SparkSession, folder: str):
        self.outlook = VersionedTable(
            spark, f"{folder}/outlook", "date", ["location", "date"]
        )
        self._days = VersionedTable(
            spark, f"{folder}/snapshot_days", "date", [*SNAPSHOT_KEY, "date"]
        )

    def __call__(self, forecast_hours: DataFrame, batch: int) -> None:
        updates_df = forecast_hours.dropna(subset="solarradiation").select(
            *SNAPSHOT_KEY,
            "date",
            F.array(F.struct("pos", "solarradiation")).alias("hours"),
        )
        dates = self._days.days_of(updates_df)
        affected_keys_df = updates_df.select("location", "date").distinct()
        if self._days.exists:
            snapshot_keys_df = updates_df.select("snapshot_id", "date").distinct()
            updates_df = updates_df.unionByName(
                self._days.read_days(dates, snapshot_keys_df)
            )
        self._days.add(self._gather(updates_df))
        self.outlook.add(self._summarise(self._days.read_days(dates, affected_keys_df)))

    @staticmethod
    def _gather(partial_days_df: DataFrame) -> DataFrame:
        return partial_days_df.groupBy(*SNAPSHOT_KEY, "date").agg(
            F.sort_array(union_of("hours")).alias("hours")
        )

    @staticmethod
    def _summarise(snapshot_days_df: DataFrame) -> DataFrame:
        day_key = ["location", "date"]
        complete_df = snapshot_days_df.filter(F.size("hours") >= MIN_HOURS_PER_FULL_DAY)
        insolation = (
            F.aggregate("hours.solarradiation", F.lit(0.0), lambda acc, x: acc + x)
            / 1000
        )

        def value_at_rank(rank: int, column: str) -> Column:
            return F.max(F.when(F.col("rank") == rank, F.col(column)))

        latest_two_df = top_n_per_key(
            complete_df.select(*SNAPSHOT_KEY, "date", insolation.alias("insolation")),
            day_key,
            [F.desc("issued_at"), F.desc("snapshot_id")],
            2,
        )
        estimates_df = latest_two_df.groupBy(*day_key).agg(
            value_at_rank(1, "snapshot_id").alias("snapshot_id"),
            value_at_rank(1, "insolation").alias("insolation_kwh_m2"),
            value_at_rank(2, "insolation").alias("previous_kwh_m2"),
        )
        return (
            complete_df.groupBy(*day_key)
            .agg(F.count("*").alias("snapshots"))
            .join(estimates_df, day_key)
        )


class ForecastFreshness:
    """Sessionizes each location's forecast issue times, with a maximum gap of `fresh_hours`.

    Sessions (`spells`) are partitioned by the start date of the next session. A new forecast
    can only affect partitions from its issue date onward, so earlier ones are not read.
    """

    COLUMNS = ("location", "issued_at")

    def __init__(self, spark: SparkSession, folder: str, fresh_hours: int = 24):
        self.spells = VersionedTable(spark, f"{folder}/spells", "followed_on")
        self._issues = VersionedTable(spark, f"{folder}/issues", "issued_at")
        self._fresh_hours = fresh_hours

    def __call__(self, forecast_hours: DataFrame, batch: int) -> None:
        issues_df = forecast_hours.select(*self.COLUMNS)
        with deduplicate_batch(
            self._issues, issues_df, self.COLUMNS, batch
        ) as new_issues_df:
            # Issue times in the same bucket always share a session, so pre-aggregate them to
            # bound the rows per location.
            time_bucket = F.floor(to_epoch_hour("issued_at") / self._fresh_hours).alias(
                "stretch"
            )
            intervals_df = (
                new_issues_df.groupBy("location", time_bucket)
                .agg(
                    F.min("issued_at").alias("first_issued_at"),
                    F.max("issued_at").alias("last_issued_at"),
                    F.count("*").alias("issues"),
                )
                .drop("stretch")
            )
            min_issue_date = new_issues_df.agg(F.min(F.to_date("issued_at"))).first()[0]
            affected_periods = (
                self.spells.periods_from(min_issue_date) if min_issue_date else []
            )
            if affected_periods:
                intervals_df = intervals_df.union(
                    self.spells.read(affected_periods).select(*intervals_df.columns)
                )
            self.spells.replace(
                affected_periods, self._join_pieces(intervals_df), batch
            )

    def _join_pieces(self, intervals_df: DataFrame) -> DataFrame:
        start = F.col("first_issued_at")
        end = F.col("last_issued_at")
        window = Window.partitionBy("location").orderBy(start)
        previous_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.when(
            hours_between(previous_max_end, start) <= self._fresh_hours, 0
        ).otherwise(1)
        next_start = F.lead(start).over(window)
        return (
            intervals_df.withColumn("opens", is_new_session)
            .withColumn("spell", F.sum("opens").over(window))
            .groupBy("location", "spell")
            .agg(
                F.min(start).alias("first_issued_at"),
                F.max(end).alias("last_issued_at"),
                F.sum("issues").alias("issues"),
            )
            .withColumn(
                "stale_hours", hours_between(end, next_start) - self._fresh_hours
            )
            .withColumn(
                "followed_on", F.coalesce(F.to_date(next_start), F.lit(date.max))
            )
            .drop("spell")
        )


class ForecastVerification:
    """Incrementally joins day-ahead radiation forecasts to the latest observation of each hour."""

    FORECAST_COLUMNS = (
        *SNAPSHOT_KEY,
        "pos",
        "date",
        "time",
        "source",
        "solarradiation",
    )
    HISTORY_COLUMNS = ("row_id", "name", "datetime", "solarradiation")

    def __init__(self, spark: SparkSession, folder: str):
        self.matches = VersionedTable(
            spark, f"{folder}/matches", "ts", [*ROW_KEY, "ts"]
        )
        state_key = [*HOUR_KEY, *ROW_KEY]
        self._sides = VersionedTable(
            spark, f"{folder}/sides", "ts", state_key, ["row_id"]
        )

    @staticmethod
    def both_sides(forecast_hours: DataFrame, history_hours: DataFrame) -> DataFrame:
        """Union the forecast and observation streams. Only observations have a `row_id`."""
        day_ahead_df = forecast_hours.filter(
            (F.col("source") == "fcst") & (lead_days() == 1)
        )
        forecasts_df = day_ahead_df.select(
            "location", forecast_hour().alias("ts"), *ROW_KEY, "solarradiation"
        )
        observations_df = add_hour_key(history_hours).select(
            *HOUR_KEY, "row_id", "solarradiation"
        )
        return forecasts_df.unionByName(observations_df, allowMissingColumns=True)

    def __call__(self, batch_df: DataFrame, batch: int) -> None:
        days = self._sides.days_of(batch_df)
        existing_period_days = self._sides.in_stored_periods(days)
        self._sides.add(batch_df)
        # Partitions created by this batch contain only its rows, so they need no join on the keys.
        affected_df = self._sides.read_days(
            sorted(set(days) - set(existing_period_days))
        )
        if existing_period_days:
            affected_df = affected_df.union(
                self._sides.read_days(
                    existing_period_days, batch_df[HOUR_KEY].distinct()
                )
            )
        with materialized(affected_df) as state_df:
            self.matches.add(self._match(state_df))

    @staticmethod
    def _match(state_df: DataFrame) -> DataFrame:
        radiation = F.col("solarradiation")
        forecasts_df = state_df.filter(F.col("row_id").isNull()).select(
            *ROW_KEY, *HOUR_KEY, radiation.alias("forecast_radiation")
        )
        observations_df = state_df.filter(F.col("row_id").isNotNull()).select(
            *HOUR_KEY, "row_id", radiation.alias("observed_radiation")
        )
        error = F.col("forecast_radiation") - F.col("observed_radiation")
        matches_df = salted_join(forecasts_df, observations_df, HOUR_KEY).select(
            *ROW_KEY, *HOUR_KEY, "row_id", "forecast_radiation", "observed_radiation"
        )
        return matches_df.withColumn("error", error)
