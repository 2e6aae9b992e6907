"""Test the generic operators against brute-force results on adversarial inputs."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sunledger import settings
from sunledger.operators.components import connected_components
from sunledger.operators.ordered import OrderedGroups, max_aggregate, sum_aggregate
from sunledger.operators.profile import (
    match_columns,
    find_missing_columns,
    find_shared_columns,
    select_value_columns,
)
from sunledger.operators.series import find_runs, assign_overlapping_blocks
from sunledger.sources.arrow import create_small_dataframe
from tests.support import collect_tuples


def test_running_aggregates_handle_skewed_group(spark, configure):
    configure({settings.SLICE_ROWS: 100})
    rng = random.Random(0)
    rows = [
        (rng.choice([0, 0, rng.randrange(99)]), i, rng.choice([None, i % 777]))
        for i in range(3000)
    ]
    df = create_small_dataframe(spark, rows, "key int, step int, value int")
    groups = OrderedGroups.measure(df, ["key"], "step")
    assert collect_tuples(groups.cuts, "key") == [(0,)]
    assert 15 < groups.most_cuts < 25

    expected, values_by_key = [], {}
    for key, step, value in rows:
        preceding = values_by_key.setdefault(key, [])
        expected.append((step, sum(preceding), max(preceding, default=None)))
        preceding += [] if value is None else [value]
    result = groups.fold_earlier_rows(
        df, sum=sum_aggregate(F.col("value")), peak=max_aggregate(F.col("value"))
    )
    assert collect_tuples(result, "step", "sum", "peak") == expected


@pytest.mark.parametrize("block_hours", [1, 7, 1000])
def test_runs_do_not_depend_on_block_boundaries(spark, configure, block_hours):
    configure({settings.BLOCK_HOURS: block_hours})
    rng = random.Random(1)
    ts = datetime(1969, 12, 20)
    state = None
    run_id = 0
    rows = []
    for _ in range(600):
        step = rng.choices([1, 2, 3, 40], [20, 4, 1, 1])[0]
        next_state = rng.choice([state] * 12 + ["a", "b", None])
        run_id += step > 2 or next_state != state
        ts, state = ts + timedelta(hours=step), next_state
        rows.append((run_id, ts, state))
    runs = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    expected = [
        (run[0][1], run[-1][1], len(run), run[0][2]) for run in runs if len(run) >= 3
    ]

    df = create_small_dataframe(spark, rows, "run int, ts timestamp_ntz, state string")
    df = df.selectExpr("1 AS key", "ts", "state")
    result = find_runs(
        assign_overlapping_blocks(df), ["key"], same=["state"], max_step=2, min_hours=3
    )
    assert collect_tuples(result, "start_ts", "end_ts", "hours", "state") == expected


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_on_long_chain_star_and_pairs(
    spark, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(200)]
    pairs = [(2000, 2001), (2001, 2000), (3000, 3001)]
    labels = collect_tuples(
        connected_components(
            create_small_dataframe(spark, chain + star + pairs, "a int, b int")
        ),
        "*",
    )
    assert [node for node, _ in labels] == sorted(
        {node for edge in chain + star + pairs for node in edge}
    )
    assert all(node // 1000 == component // 1000 for node, component in labels)
    assert len({component for _, component in labels}) == 4


def test_columns_match_by_exact_name_even_when_all_null(spark):
    history_df = create_small_dataframe(
        spark, [("A", "t", 1, None)], "name string, datetime string, Temp int, dew int"
    )
    forecast_df = create_small_dataframe(
        spark, [("A", 1, None, 1)], "location string, temp int, dew string, extra int"
    )
    assert select_value_columns(history_df).columns == ["Temp", "dew"]
    assert collect_tuples(
        find_missing_columns(history_df, forecast_df), "column_name", "non_null"
    ) == [("Temp", 1)]
    assert collect_tuples(find_shared_columns(history_df, forecast_df), "*") == [
        ("dew", 3, "int", 0, "string", 0)
    ]
    assert collect_tuples(match_columns(history_df, forecast_df), "*") == [
        ("A", "Temp", 2, "missing", 1, None),
        ("A", "dew", 3, "shared", 0, 0),
    ]
