"""Schemas and validation rules for hourly reports and the daily table."""

MEASURES = (
    "air_temperature",
    "dew_point",
    "sea_lvl_pressure",
    "wind_direction",
    "wind_speed",
    "sky_condition",
    "one_hour_precipitation",
    "six_hour_precipitation",
)

# The twelve integer fields of a report line, in source order.
INTEGER_FIELDS = ("year", "month", "day", "hour", *MEASURES)

STAGING_COLUMNS = {"station_id": "string", **dict.fromkeys(INTEGER_FIELDS, "int")}

DECIMAL = "decimal(15,5)"

DAILY_COLUMNS = {
    "station_id": "string",
    "date": "date",
    "n_records": "int",
    "air_temperature_avg": DECIMAL,
    "air_temperature_min": DECIMAL,
    "air_temperature_max": DECIMAL,
    "dew_point_avg": DECIMAL,
    "dew_point_min": DECIMAL,
    "dew_point_max": DECIMAL,
    "sea_lvl_pressure_avg": DECIMAL,
    "sea_lvl_pressure_min": DECIMAL,
    "sea_lvl_pressure_max": DECIMAL,
    "wind_direction": DECIMAL,
    "wind_speed_avg": DECIMAL,
    "wind_speed_min": DECIMAL,
    "wind_speed_max": DECIMAL,
    "sky_condition": "int",
    "one_hour_precipitation_avg": DECIMAL,
    "one_hour_precipitation_min": DECIMAL,
    "one_hour_precipitation_max": DECIMAL,
    "six_hour_precipitation_avg": DECIMAL,
    "six_hour_precipitation_min": DECIMAL,
    "six_hour_precipitation_max": DECIMAL,
}
DAILY_KEY = ["station_id", "date"]
DAILY_VALUES = [name for name in DAILY_COLUMNS if name not in DAILY_KEY]

# Sentinel for a missing value in the source text.
MISSING = "-9999"

# Minimum number of reports with a non-null hour for a day to be loaded into the daily table.
MIN_RECORDS = 4

# Valid station id lengths. Closed years only use ids of the historical length.
MIN_ID_LENGTH = 12
MAX_ID_LENGTH = 14
HISTORICAL_ID_LENGTH = 12

# Physically plausible range of each measure, in raw units. Both bounds are inclusive.
PLAUSIBLE_RANGES = {
    "air_temperature": (-900, 600),
    "dew_point": (-1000, 400),
    "sea_lvl_pressure": (8600, 10900),
    "wind_direction": (0, 360),
    "wind_speed": (0, 900),
    "sky_condition": (0, 19),
    "one_hour_precipitation": (-1, 4000),
    "six_hour_precipitation": (-1, 9000),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
