"""Streaming aggregation of daily request costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.requests import billed_days, cost_for_days, resolve_horizon
from sunledger.sources.versioned import VersionedTable


class DailySpend:
    """Maintains the fleet's daily request count and cost.

    Requests are never duplicated or corrected, so the state is one row per day and is
    held in Spark's state store. The sink receives only the updated days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.days = VersionedTable(spark, f"{folder}/daily_spend", "date", ["date"])

    @staticmethod
    def totals(requests: DataFrame) -> DataFrame:
        return (
            resolve_horizon(requests)
            .groupBy(F.to_date("requested_at").alias("date"))
            .agg(
                F.count("*").alias("requests"),
                cost_for_days(F.sum(billed_days())).alias("cost"),
            )
        )

    def __call__(self, updates_df: DataFrame, batch: int) -> None:
        self.days.add(updates_df)
