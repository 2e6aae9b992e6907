"""Test that salting spreads a hot key (a third of all rows) across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from sunledger.operators import skew
from sunledger.operators.accuracy import join_observations
from sunledger.operators.forecasts import get_predicted_hours
from sunledger.sources.tables import Tables
from sunledger.sources.workspace import materialize
from tests.support import assert_same_rows, copy_with_replacements

HOT_KEY_SQL = "(SELECT mode(name) FROM history_hours)"
# Introduce skew by reassigning every third row to the same location.
SKEWED_TABLE_SQL = {
    "history_files": f"SELECT * REPLACE (if(file_id % 3, location, {HOT_KEY_SQL}) AS location)",
    "history_hours": f"SELECT * REPLACE (if(row_id % 3, name, {HOT_KEY_SQL}) AS name)",
    "forecast_requests": f"""SELECT * REPLACE (
        if(request_id % 3, location, {HOT_KEY_SQL}) AS location,
        if(request_id % 3, requested_at, '2024-04-12') AS requested_at,
        if(request_id % 3, start_date, '2024-04-12') AS start_date,
        if(request_id % 3, end_date, '2024-04-12') AS end_date)""",
}


@pytest.fixture(autouse=True)
def plain_shuffles(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        }
    )


@pytest.fixture(scope="module")
def crowded(fleet, tmp_path_factory):
    replacements = {
        name: f"{select_clause} FROM {name}"
        for name, select_clause in SKEWED_TABLE_SQL.items()
    }
    return copy_with_replacements(
        fleet, tmp_path_factory.mktemp("crowded"), **replacements
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how, hot", [("inner", 7), ("left", None), ("left_semi", 7)])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, how, hot):
    join_key = F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    small_df = spark.range(1800).selectExpr("id % 900 AS key", "id AS partner")
    unsalted_df = skewed_df.join(small_df, "key", how)
    salted_df = skew.salted_join(skewed_df, small_df, ["key"], how)
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())
    assert max_partition_share(salted_df) < max_partition_share(unsalted_df) / 2


def test_join_observations_salts_hour_with_many_snapshots(spark, fleet, monkeypatch):
    tables = Tables(spark, fleet)
    history_df = tables["history_hours"]
    predicted_df = get_predicted_hours(tables["forecast_hours"], [])
    hot_key_df = join_observations(predicted_df, history_df, []).limit(1)
    extra_snapshot_ids = F.explode(
        F.sequence(F.lit(-predicted_df.count() // 2), F.lit(-1))
    )
    skewed_df = materialize(
        predicted_df.unionByName(
            hot_key_df.withColumn("snapshot_id", extra_snapshot_ids)
        )
    )
    salted_df = join_observations(skewed_df, history_df, ["temp"], "left")
    monkeypatch.setattr(skew, "_hot_keys", lambda *args: None)
    unsalted_df = join_observations(skewed_df, history_df, ["temp"], "left")
    assert_same_rows(salted_df.toArrow(), unsalted_df.toArrow())
    assert max_partition_share(salted_df) < max_partition_share(unsalted_df) / 2
