"""Streaming sink that aggregates meter readings into daily energy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.power import READING_KEY, has_capacity
from sunledger.sources.versioned import VersionedTable

ARRAY_DAY_KEY = ["array_id", "date"]


class DailyEnergy:
    """Maintains daily energy totals per array.

    A corrected reading can lower a peak, so each (array, date) affected by a batch is
    recomputed from the current readings instead of being updated incrementally.
    """

    COLUMNS = ("reading_id", *READING_KEY, "power_kw")

    def __init__(self, arrays: DataFrame, folder: str):
        spark = arrays.sparkSession
        self.days = VersionedTable(
            spark, f"{folder}/daily_energy", "date", ARRAY_DAY_KEY
        )
        self._hours = VersionedTable(
            spark, f"{folder}/readings", "ts", READING_KEY, ["reading_id"]
        )
        self._arrays = arrays.filter(has_capacity()).select("array_id", "capacity_kw")

    def __call__(self, readings: DataFrame, batch: int) -> None:
        batch_df = readings.select(*self.COLUMNS, F.to_date("ts").alias("date"))
        self._hours.add(batch_df)
        daily_df = (
            self._hours.read_days(
                self._hours.days_of(batch_df), batch_df[ARRAY_DAY_KEY].distinct()
            )
            .groupBy(*ARRAY_DAY_KEY)
            .agg(
                F.count("power_kw").alias("hours"),
                F.sum("power_kw").alias("energy_kwh"),
                F.max("power_kw").alias("peak_kw"),
            )
            .join(self._arrays, "array_id", "left")
            .withColumn("kwh_per_kw", F.col("energy_kwh") / F.col("capacity_kw"))
        )
        self.days.add(daily_df.drop("capacity_kw"))
