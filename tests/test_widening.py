"""Tests that widening maps each JSON key to its own column in a single pass over an hour's members."""

import json

from sunledger.operators import widening
from sunledger.sources.workspace import materialize
from tests.support import create_df, collect_tuples


def build_hours_and_fields(spark, *hours):
    body = '{"days":[{"datetime":"2024-02-28","hours":[' + ",".join(hours) + "]}]}"
    responses = create_df(
        spark, "forecast_responses", [{"body": body}, {"response_id": 2}]
    )
    raw_df = materialize(widening.parse_untyped_hours(responses, ["response_id"]))
    return raw_df, widening.choose_fields(
        widening.discover_fields(raw_df), widening.get_key_columns(raw_df)
    )


def test_members_are_not_rescanned_per_column(spark, capsys):
    values = {f"key_{i}": i for i in range(40)}
    hour = json.dumps({"datetime": "01:00:00", **values})
    wide_df = widening.widen_hours(*build_hours_and_fields(spark, hour))
    assert collect_tuples(wide_df, *values) == [tuple(values.values())]
    wide_df.explain()
    post_scan_plan, _ = capsys.readouterr().out.split("FileScan")
    assert post_scan_plan.count("members#") == 1


def test_columns_stay_aligned_with_null_missing_duplicate_and_mistyped_values(spark):
    # Synthetic hourly records with a duplicate key, an empty key and inconsistent value types.
    raw_df, fields = build_hours_and_fields(
        spark,
        '{"datetime":"01:00:00","a":1,"a":9,"b":3,"":"x","list":[1,null],"none":null}',
        '{"datetime":"02:00:00","a":"4","b":null,"list":{}}',
        '{"b":5,"a":6,"datetime":"03:00:00","":""}',
    )
    wide_df = widening.widen_hours(raw_df, fields)
    assert collect_tuples(
        wide_df, "response_id", "pos", "a", "b", "field", "list", "none"
    ) == [
        (None, 0, 1.0, 3.0, "x", ["1", None], None),
        (None, 1, None, None, None, None, None),
        (None, 2, 6.0, 5.0, "", None, None),
    ]
    assert ("a", "a", "number", 3, 1, 1.0, 6.0) in fields
    rejected_df = widening.find_rejected_values(raw_df, fields)
    assert collect_tuples(
        rejected_df, "pos", "key_name", "kind", "expected", "value_json"
    ) == [
        (1, "a", "string", "number", '"4"'),
        (1, "list", "object", "array", "{}"),
    ]


def test_empty_input_returns_empty_table_with_key_columns(spark):
    wide_df = widening.widen_hours(*build_hours_and_fields(spark))
    assert wide_df.columns == ["response_id", "pos", "date", "time"]
    assert wide_df.isEmpty()
