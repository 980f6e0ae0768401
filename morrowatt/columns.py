"""Column names shared by readings, feature tables and model inputs."""

HOURLY_KEY_COLUMNS = ["load_area", "ts"]

# Air temperature, dew point, humidity, rain, snow, wind direction, wind speed, gust speed,
# pressure, sunshine and condition code.
WEATHER_COLUMNS = "temp dwpt rhum prcp snow wdir wspd wpgt pres tsun coco".split()

# Metered load arrives two days late, so its shortest usable lag is three days.
MAX_LAG_HOURS = 240
LAG_HOURS = {
    "temp": range(24, MAX_LAG_HOURS + 1, 24),
    "mw": range(72, MAX_LAG_HOURS + 1, 24),
}
ROLLING_WINDOW_HOURS = (24, 48, 72)

# Lags of up to one week are candidate features. Longer lags are only used to impute missing values.
CANDIDATE_LAG_HOURS = {"mw": range(72, 169, 24), "temp": range(24, 169, 24)}


def lag_name(column: str, hours: int) -> str:
    return f"{column}_lag_{hours}"


def rolling_column_name(column: str, hours: int) -> str:
    return f"{column}_rolling_{hours}"


LAG_COLUMNS = [
    lag_name(column, h) for column, hours in LAG_HOURS.items() for h in hours
]
ROLLING_MEAN_COLUMNS = [rolling_column_name("temp", h) for h in ROLLING_WINDOW_HOURS]
CALENDAR_COLUMNS = ["hour", "dayofweek", "month", "is_weekend"]
HOLIDAY_FLAGS = [
    "is_holiday",
    "is_thanksgiving",
    "is_thanksgiving_eve",
    "is_black_friday",
]

FEATURE_TYPES = {
    "load_area": "string",
    "ts": "timestamp",
    **dict.fromkeys(["mw", "temp"], "double"),
    **dict.fromkeys(CALENDAR_COLUMNS, "int"),
    **dict.fromkeys([*HOLIDAY_FLAGS, "is_daylight_savings"], "boolean"),
    **dict.fromkeys(["hdd", "cdd", *ROLLING_MEAN_COLUMNS, *LAG_COLUMNS], "double"),
}
FEATURE_COLUMNS = list(FEATURE_TYPES)

CANDIDATE_LAGS = [
    lag_name(c, h) for c, hours in CANDIDATE_LAG_HOURS.items() for h in hours
]
CANDIDATE_LOAD_LAGS = [lag_name("mw", h) for h in CANDIDATE_LAG_HOURS["mw"]]
WEATHER_INPUTS = ["temp", "cdd", "hdd", "temp_rolling_24"]
NUMERIC_INPUTS = [*WEATHER_INPUTS, *CANDIDATE_LAGS]
CALENDAR_INPUTS = ["hour", "dow", "month"]
FLAG_INPUTS = [
    "is_holiday",
    "is_weekend",
    "is_black_friday",
    "is_thanksgiving",
    "is_thanksgiving_eve",
]
CATEGORICAL_INPUTS = [*CALENDAR_INPUTS, *FLAG_INPUTS]

# Aliases for the Thanksgiving flags, accepted in externally generated feature tables.
FLAG_ALIASES = {
    "blackFriday": "is_black_friday",
    "thanksgiving": "is_thanksgiving",
    "thanksgiving_eve": "is_thanksgiving_eve",
}
