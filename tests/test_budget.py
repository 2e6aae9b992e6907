"""Test API call budget allocation against a greedy reference implementation."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from sunledger.operators.budget import get_calls_with_value, allocate_budget
from sunledger.operators.requests import PRICE_PER_DAY
from sunledger.sources.service import RecordedService
from sunledger.sources.workspace import materialize
from tests.support import create_df, collect_tuples

WATTS = {"A": 1001, "B": 2002, "C": 3003, "Bare": 0}


@pytest.mark.parametrize("budget", ["-1", "0", "0.1", "0.12", "99"])
def test_allocation_matches_greedy_reference_and_stays_within_budget(
    spark, tiny_slices, budget
):
    rng = random.Random(0)
    calls = [
        (rng.choice(list(WATTS)), rng.randint(1, 4), rng.randint(0, 6))
        for _ in range(150)
    ]
    requests = [
        dict(
            request_id=n,
            location=location,
            requested_at=datetime(2024, 1, day),
            horizon_days=horizon_days,
        )
        for n, (location, day, horizon_days) in enumerate(calls)
    ]
    arrays = [{"location": location, "capacity_kw": 1.0005} for location in "ABBCCC"]
    arrays += [{"location": "A", "capacity_kw": kw} for kw in (None, -5.0)]

    def priority_key(request_id):
        location, _, horizon_days = calls[request_id]
        return (
            horizon_days > 0,
            horizon_days and -Fraction(WATTS[location], horizon_days),
            request_id,
        )

    running_cost, expected = 0, []
    for request_id in sorted({calls.index(call) for call in calls}, key=priority_key):
        running_cost += calls[request_id][2] * PRICE_PER_DAY
        expected.append(
            (
                request_id,
                running_cost,
                "fetched" if running_cost <= Decimal(budget) else "deferred",
            )
        )

    inputs = create_df(spark, "forecast_requests", requests), create_df(
        spark, "pv_arrays", arrays
    )
    allocation_df = allocate_budget(
        materialize(get_calls_with_value(*inputs)), Decimal(budget)
    )
    assert collect_tuples(
        allocation_df, "request_id", "running_cost", "decision"
    ) == sorted(expected)
