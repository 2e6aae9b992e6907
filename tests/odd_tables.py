"""Generators for small tables that cover the edge cases their schemas allow.

All data is synthetic, including the access keys and the
deliberately malformed JSON and CSV.
"""

import json
import random
from datetime import date, datetime, timedelta

from sunledger.schema import (
    DEFAULT_ELEMENTS,
    HISTORY_VALUE_COLUMNS,
    HOUR_KEYS,
    is_measure,
)

HOUR = timedelta(hours=1)
HOT_LOCATION = "Big Farm,XA"
LOCATIONS = [
    HOT_LOCATION,
    "big farm,XA",
    "Ås/Øst 北,XB",
    "O'Mill & Weir*~+%2C,XC",
    "Isle,XD",
    "",
    "\U0001f31e,XE",
]
ZONES = [
    "America/Denver",
    "Nowhere/Else",
    "Europe/Berlin",
    None,
    "Australia/Lord_Howe",
    "UTC",
]
# DST transition dates for these time zones, plus the days around the start of the test period.
DAYS = [date(2023, 11, 5), date(2024, 3, 10), date(2024, 3, 31)] + [
    date(2024, 4, day) for day in (7, 8, 9, 10, 11, 15)
]
PRECIP_TYPE_LISTS = [
    None,
    [],
    ["rain"],
    ["Snow "],
    ["snow", "rain", "rain"],
    ["freezingrain"],
    [" ", "ice"],
]
MEASURES = [name for name in HISTORY_VALUE_COLUMNS if is_measure(name)]
# Low cardinality makes ties and runs common; several values fall exactly on a threshold.
VALUE_CHOICES = {
    "temp": [-99.9, -3.0, 0.0, 41.5, 41.5, 51.5, 51.6, 70.0],
    "precip": [-0.01, 0.0, 0.0, 0.0, 0.02, 0.3],
    "precipprob": [-1.0, 0.0, 9.9, 10.0, 100.0, 140.0],
    "snow": [0.0] * 30 + [0.4],
    "snowdepth": [0.0, 1.0, 2.0],
    "windspeed": [0.0, 5.0, 10.0, 222.2],
    "winddir": [0.0, 90.0, 360.0, 400.0],
    "cloudcover": [0.0, 5.0, 25.0, 75.0, 100.0, 130.0],
    "solarradiation": [-5.0, 0.0, 200.0, 450.0, 700.0, 1500.0, 1999.0],
    "sunazimuth": [0.0, 95.0, 180.0, 360.0],
    "sunelevation": [-10.0, 0.0, 10.0, 35.5, 35.5, 62.0],
}

MALFORMED_JSON = [
    "",
    " ",
    "null",
    "7",
    "<html>key=MADEUP1</html>",
    "{'days': []}",
    '{"days": []} x',
]
EDGE_CASE_BODIES = [
    {},
    [],
    {"days": None},
    {"days": {}},
    {"days": []},
    {"days": [None]},
    {"days": [3]},
    {"days": [{"hours": []}]},
    {"days": [{"datetime": "2024-04-09"}]},
    {"days": [{"datetime": "2024-04-09", "hours": "none"}]},
    {"days": [{"datetime": "2024-04-09", "hours": [None]}]},
    {"days": [{"datetime": "2024-04-09", "hours": [1, {"datetime": "01:00:00"}]}]},
    {"days": [{"datetime": "2024-04-09", "hours": [{"datetime": None}]}]},
    {"days": [{"hours": [{"datetime": "01:00:00"}]}]},
    {
        "Days": [],
        "days": [{"datetime": "2024-02-30", "hours": [{"datetime": "25:00:00"}]}],
    },
]
EDGE_CASE_FIELDS = [
    {"temp": "n/a"},
    {"temp": "12.5"},
    {"temp": "NaN"},
    {"dew": True},
    {"precip": [1]},
    {"snow": {"temp": 3}},
    {"cloudcover": 7},
    {"humidity": 1e-7},
    {"preciptype": "rain"},
    {"stations": {"a": 1}},
    {"Temp": 3.5},
    {"date": "2024-01-02"},
    {"date": "2024-1-2"},
    {"date": None},
    {"time": "05:30:00"},
    {"time": "5pm"},
    {"note": 'Hazy, "bright" é'},
    {"note": None},
    {"ok": False},
    {"a.b": [1, "x"]},
    {"quality": {"z": 1, "a": [1.5, None]}},
    {"sealevelpressure": 1013},
    {"source": ""},
]


def make_edge_case_tables(seed=0):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    requests = _make_requests(rng)
    tables = {
        "sites": _make_sites(rng),
        "weather_elements": _make_elements(),
        "history_hours": _make_history(rng),
        "forecast_hours": _make_forecasts(rng),
        "forecast_requests": requests,
        "forecast_responses": _make_responses(rng, len(requests)),
        "history_files": _make_files(rng, _make_csv_texts(rng)),
        "forecast_files": _make_files(rng, _make_json_texts(rng)),
        "pv_arrays": _arrays(rng),
        "power_readings": _make_readings(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _hourly_timestamps(day):
    return [datetime(day.year, day.month, day.day, hour) for hour in range(24)]


def _maybe_null(rng, value, null_rate=0.03):
    return None if rng.random() < null_rate else value


def _make_weather(rng):
    return {
        name: _maybe_null(rng, rng.choice(VALUE_CHOICES.get(name, [1.0, 55.25])))
        for name in MEASURES
    }


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)


def _make_sites(rng):
    named_sites = [
        {
            "location": location,
            "district": rng.choice(["Vale", "Vale", "Vale", "unknown", None]),
            "timezone": zone,
        }
        for location, zone in zip(LOCATIONS, ZONES)
    ]
    coordinates = [(10.0, 20.0)] * 9 + [
        (0.0, 179.95),
        (0.01, -179.96),
        (89.99, 5.0),
        (89.98, -170.0),
        (5.0, None),
    ]
    for stddev in (1e-6, 1e-3, 0.05, 0.6):
        coordinates += [
            (rng.gauss(10, stddev), rng.gauss(20, stddev)) for _ in range(25)
        ]
    return named_sites + [
        {
            "location": f"{rng.choice('aBé')}{i}",
            "latitude": latitude,
            "longitude": longitude,
        }
        for i, (latitude, longitude) in enumerate(coordinates)
    ]


def _make_elements():
    limits = {
        "temp": (-80, 135),
        "winddir": (0, 360),
        "precip": (0, None),
        "cloudcover": (None, 100),
    }
    limits |= {"windspeed": (0, 1), "Temp": (0, 1), "source": (0, 1)}
    return [
        {
            "element": name,
            "kind": "text" if name == "windspeed" else "number",
            **dict(zip(["min_value", "max_value"], limits.get(name, ()))),
        }
        for name in [*DEFAULT_ELEMENTS, "Temp"]
    ]


def _make_history(rng):
    rows, weather = [], _make_weather(rng)
    for index, location in enumerate(LOCATIONS):
        stations = [None, "", f"S{index // 2}", f" S{index // 2} ,s{index},,s{index}"]
        for ts in [
            hour
            for day in DAYS
            if rng.random() < 0.9
            for hour in _hourly_timestamps(day)
        ]:
            for _ in range(rng.choices([0, 1, 2, 3], [1, 24, 4, 1])[0]):
                weather = weather if rng.random() < 0.55 else _make_weather(rng)
                precip_types = rng.choice(PRECIP_TYPE_LISTS)
                rows.append(
                    {
                        **weather,
                        "name": _maybe_null(rng, location, 0.005),
                        "datetime": _maybe_null(rng, ts, 0.005),
                        "preciptype": (
                            None if precip_types is None else ",".join(precip_types)
                        ),
                        "stations": rng.choice(stations) if index < 6 else None,
                    }
                )
    duplicate_keys = [(HOT_LOCATION, datetime(2023, 11, 5, 1))] * 300
    duplicate_keys += [("Isle,XD", datetime(2024, 4, 7, 1))] * 6
    rows += [
        {**_make_weather(rng), "name": name, "datetime": ts}
        for name, ts in duplicate_keys
    ]
    rng.shuffle(rows)
    return [
        {
            **row,
            "row_id": 7 * i - 50,
            "export_id": rng.randrange(4),
            "loaded_at": datetime(2024, 5, 1),
        }
        for i, row in enumerate(rows)
    ]


def _make_forecasts(rng):
    rows = []
    for snapshot_id in range(90):
        day = rng.choice(DAYS[1:]) - timedelta(days=1)
        issued_at = (
            _hourly_timestamps(day)[0] + rng.choice([0, 6, 6, 17.2501, 24]) * HOUR
        )
        location = rng.choice([HOT_LOCATION] * 4 + LOCATIONS[1:] + ["Only Forecast,XF"])
        days = [
            day + timedelta(day_offset) for day_offset in range(rng.choice([1, 3, 3]))
        ]
        hours = [
            hour for forecast_day in days for hour in _hourly_timestamps(forecast_day)
        ]
        hours = [
            hour for hour in hours for _ in range(rng.choices([0, 1, 2], [1, 60, 1])[0])
        ]
        for pos, hour in enumerate(hours):
            rows.append(
                {
                    **_make_hour(rng, hour),
                    "snapshot_id": snapshot_id,
                    "location": location,
                    "issued_at": issued_at,
                    "pos": 2 * pos + 1,
                    "date": hour.date(),
                    "time": f"{hour:%H:%M:%S}",
                }
            )
    return _add_duplicates(rng, rows)


def _make_hour(rng, ts):
    record = {
        **_make_weather(rng),
        "datetime": f"{ts:%H:%M:%S}",
        "preciptype": rng.choice(PRECIP_TYPE_LISTS),
        "stations": rng.choice([None, [], ["B", "A"], ['[q"\\\n\n]']]),
        "source": rng.choice(["fcst"] * 6 + ["obs", "Obs", None]),
    }
    return {key: record[key] for key in HOUR_KEYS}


def _make_edge_case_hour(rng, ts):
    fields = [
        item
        for item in _make_hour(rng, ts).items()
        if item[0] == "datetime" or rng.random() < 0.9
    ]
    rng.shuffle(fields)
    return {
        **dict(fields),
        **(rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.4 else {}),
    }


def _make_requests(rng):
    element_lists = [
        None,
        None,
        [],
        ["temp", "Temp", "temp", "note"],
        ["stations", "datetime", "date"],
    ]
    return [
        {
            "request_id": i,
            "location": rng.choice(
                [HOT_LOCATION] * 6 + LOCATIONS + ["BIG FARM, XA", "isle,xd "]
            ),
            "requested_at": _hourly_timestamps(rng.choice(DAYS[1:6]))[
                rng.choice([0, 2, 6])
            ],
            "start_date": rng.choice([None, None, date(2024, 4, 5), *DAYS[3:6]]),
            "horizon_days": rng.choice([None, -2, 0, 1, 1, 5, 400]),
            "end_date": rng.choice([None] * 9 + [DAYS[3], DAYS[5], date(9999, 12, 31)]),
            "elements": rng.choice(element_lists),
        }
        for i in range(120)
    ]


def _make_responses(rng, num_requests):
    def make_timeline_json():
        days = [
            {
                "datetime": str(day),
                "hours": [
                    _make_edge_case_hour(rng, hour)
                    for hour in _hourly_timestamps(day)[: rng.randrange(6)]
                ],
            }
            for day in rng.sample(DAYS, 2)
        ]
        return json.dumps({"address": "x", "days": days}, indent=rng.choice([None, 1]))

    bodies = [
        None,
        *MALFORMED_JSON,
        *map(json.dumps, EDGE_CASE_BODIES),
        make_timeline_json()[:-1],
        make_timeline_json()[:-30],
    ]
    bodies += [make_timeline_json() for _ in range(90)]
    errors = [None] * 20 + [
        "",
        "timeout",
        "GET /a?key=MADEUP2&b=1 then key=MADEUP3\tkey=MADEUP4",
    ]
    rows = [
        {
            "response_id": i,
            "request_id": rng.randrange(num_requests + 5),
            "location": rng.choice(LOCATIONS),
            "fetched_at": (
                _hourly_timestamps(rng.choice(DAYS))[0]
                + rng.choice([0, 2, 2.5, 23.99, 25]) * HOUR
            ),
            "elapsed_ms": _maybe_null(rng, rng.randrange(30_000), 0.3),
            "status": rng.choice([200] * 20 + [None, 399, 400, 429, 599, 600]),
            "body": body,
            "error": rng.choice(errors),
        }
        for i, body in enumerate(rng.sample(bodies, len(bodies)))
    ]
    return _add_duplicates(rng, rows)


def _make_files(rng, texts):
    return [
        {
            "file_id": i - 1,
            "location": rng.choice(LOCATIONS[:6]),
            "saved_at": datetime(2024, 3, 10, rng.randrange(1, 4)),
            "file_name": "same name",
            "content": text,
        }
        for i, text in enumerate(texts)
    ]


def _make_csv_texts(rng):
    numeric_values = [
        "",
        "NA",
        "NaN",
        "calm",
        "1d",
        "-3",
        "+.5",
        "12.",
        '"7.25"',
        "41.5",
        "41.5",
        "0.0",
    ]
    text_values = [
        "",
        '""',
        "obs",
        " padded ",
        '"rain,snow"',
        '"say ""hi"", ok"',
        '""""',
        "12",
    ]
    invalid_timestamps = [
        "",
        "2024-02-30T01:00:00",
        "2024-04-09T24:00:00",
        "2024-04-09 01:00:00",
        "2024-04-09",
    ]

    def make_csv_export():
        header = rng.choice(
            [
                list(DEFAULT_ELEMENTS),
                rng.sample(DEFAULT_ELEMENTS, 12),
                [
                    "name",
                    "datetime",
                    "Temp",
                    '"a,b"',
                    "temp",
                    "note",
                    "time",
                    "preciptype",
                ],
                ["datetime", "temp"],
            ]
        )
        lines = [",".join(header)]
        for hour in (_hourly_timestamps(rng.choice(DAYS + [date(2022, 1, 1)])) * 2)[
            : rng.randrange(40)
        ]:
            ts = (
                rng.choice(invalid_timestamps)
                if rng.random() < 0.1
                else hour.isoformat()
            )
            line = ",".join(
                (
                    ts
                    if name == "datetime"
                    else rng.choice(numeric_values if name in MEASURES else text_values)
                )
                for name in header
            )
            variants = [[line], ["", line], [line + ","], [line[:-9]], [" "]]
            lines += rng.choices(variants, [20, 1, 1, 1, 1])[0]
        newline = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "\ufeff", "\ufeff" + newline])
            + newline.join(lines)
            + rng.choice(["", newline])
        )

    return ["", "\ufeff", "\r\n\n", "name,datetime,temp\n"] + [
        make_csv_export() for _ in range(24)
    ]


def _make_json_texts(rng):
    def make_forecast_json():
        hours = (_hourly_timestamps(DAYS[4]) + _hourly_timestamps(DAYS[5]))[
            : rng.randrange(1, 40)
        ]
        records = [
            {
                "date": str(hour.date()),
                "time": f"{hour:%H:%M:%S}",
                **_make_edge_case_hour(rng, hour),
            }
            for hour in hours
        ]
        return json.dumps(records, indent=rng.choice([None, 4]))

    unexpected_shapes = [
        "[]",
        "[{}]",
        "[null]",
        '[{"temp": 1}, 2]',
        '{"temp": 1}',
        "[[]]",
        "[] []",
    ]
    return [
        *MALFORMED_JSON,
        *unexpected_shapes,
        make_forecast_json()[:-1],
        make_forecast_json()[:-50],
    ] + [make_forecast_json() for _ in range(14)]


def _arrays(rng):
    capacities = [None, 0.0, -1.0] + [rng.choice([4.0, 12.5]) for _ in range(11)]
    return [
        {
            "array_id": i,
            "location": [*LOCATIONS, HOT_LOCATION, "No History,XG"][i % 9],
            "capacity_kw": capacity,
            "tilt_deg": _maybe_null(rng, rng.choice([0.0, 30.0, 90.0]), 0.15),
            "azimuth_deg": _maybe_null(rng, rng.choice([0.0, 180.0]), 0.15),
            "bifacial": rng.choice([True, False, False, None]),
        }
        for i, capacity in enumerate(capacities)
    ]


def _make_readings(rng):
    rows, power = [], 1.0
    for array_id in range(15):
        for ts in [hour for day in DAYS for hour in _hourly_timestamps(day)]:
            for _ in range(rng.choices([0, 1, 2], [1, 20, 3])[0]):
                power = (
                    power
                    if rng.random() < 0.5
                    else rng.choice([-0.01, 0.0, 40.0, *[rng.random() * 4] * 6])
                )
                rows.append(
                    {
                        "array_id": array_id,
                        "ts": ts,
                        "power_kw": _maybe_null(rng, power),
                    }
                )
    rng.shuffle(rows)
    rows_with_ids = [
        {**row, "reading_id": i, "received_at": datetime(2024, 5, 1)}
        for i, row in enumerate(rows)
    ]
    return _add_duplicates(rng, rows_with_ids)
