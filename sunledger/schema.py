"""Names and types of the weather elements, and schemas of the input tables."""

from collections.abc import Iterable

# Elements requested from the weather service by default, in request order.
# History exports have the same columns.
DEFAULT_ELEMENTS = (
    "name",
    "datetime",
    "temp",
    "feelslike",
    "dew",
    "humidity",
    "precip",
    "precipprob",
    "preciptype",
    "snow",
    "snowdepth",
    "windgust",
    "windspeed",
    "winddir",
    "sealevelpressure",
    "cloudcover",
    "visibility",
    "solarradiation",
    "solarenergy",
    "uvindex",
    "sunazimuth",
    "sunelevation",
    "stations",
    "source",
)

# Keys of an hourly record in a service response, in the order the service sends them.
HOUR_KEYS = (
    "datetime",
    "temp",
    "feelslike",
    "humidity",
    "dew",
    "precip",
    "precipprob",
    "snow",
    "snowdepth",
    "preciptype",
    "windgust",
    "windspeed",
    "winddir",
    "visibility",
    "cloudcover",
    "solarradiation",
    "solarenergy",
    "uvindex",
    "sunazimuth",
    "sunelevation",
    "stations",
    "source",
)

# Elements used as features to predict solar output.
PREDICTORS = (
    "temp",
    "precip",
    "snowdepth",
    "windspeed",
    "cloudcover",
    "solarradiation",
    "solarenergy",
    "sunazimuth",
    "sunelevation",
)

IRRADIANCE = ("solarradiation", "solarenergy")
SUN_POSITION = ("sunazimuth", "sunelevation")
LIST_ELEMENTS = ("preciptype", "stations")
TEXT_ELEMENTS = ("name", "date", "time", "datetime", "source")

FORECAST_COLUMNS = ("date", "time", *HOUR_KEYS)
HISTORY_VALUE_COLUMNS = DEFAULT_ELEMENTS[2:]

# Upper bound on plausible ground-level solar radiation, in W/m^2.
MAX_RADIATION = 1500


def get_predictors(include_irradiance: bool = True) -> tuple[str, ...]:
    """Return the predictor names, optionally excluding the service's own irradiance estimates."""
    return tuple(
        name for name in PREDICTORS if include_irradiance or name not in IRRADIANCE
    )


def is_measure(element: str) -> bool:
    return element not in LIST_ELEMENTS + TEXT_ELEMENTS


def json_fields(elements: Iterable[str]) -> dict[str, str]:
    """Map each element to its Spark type in JSON, where list elements are arrays."""
    array_types = dict.fromkeys(LIST_ELEMENTS, "array<string>")
    return {
        name: array_types.get(name, data_type)
        for name, data_type in csv_fields(elements).items()
    }


def csv_fields(elements: Iterable[str]) -> dict[str, str]:
    """Map each element to its Spark type in CSV, where lists are comma-separated strings."""
    return {name: "double" if is_measure(name) else "string" for name in elements}


def to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


_FILES_SCHEMA = "file_id bigint, location string, saved_at timestamp_ntz, file_name string, content string"

TABLE_SCHEMAS = {
    "forecast_requests": (
        "request_id bigint, location string, requested_at timestamp_ntz, start_date date, "
        "horizon_days int, end_date date, elements array<string>"
    ),
    "forecast_responses": (
        "response_id bigint, request_id bigint, location string, fetched_at timestamp_ntz, "
        "elapsed_ms int, status int, body string, error string"
    ),
    "history_files": _FILES_SCHEMA,
    "forecast_files": _FILES_SCHEMA,
    "history_hours": (
        "row_id bigint, export_id bigint, loaded_at timestamp_ntz, name string, "
        f"datetime timestamp_ntz, {to_ddl(csv_fields(HISTORY_VALUE_COLUMNS))}"
    ),
    "forecast_hours": (
        "snapshot_id bigint, location string, issued_at timestamp_ntz, pos int, date date, "
        f"time string, {to_ddl(json_fields(HOUR_KEYS))}"
    ),
    "sites": (
        "location string, district string, latitude double, longitude double, "
        "elevation_m double, timezone string"
    ),
    "pv_arrays": (
        "array_id bigint, location string, capacity_kw double, tilt_deg double, "
        "azimuth_deg double, bifacial boolean, installed_on date"
    ),
    "power_readings": (
        "reading_id bigint, array_id bigint, ts timestamp_ntz, power_kw double, "
        "received_at timestamp_ntz"
    ),
    "weather_elements": (
        "element string, kind string, unit string, min_value double, max_value double"
    ),
}
