"""Column names, column sets and fixed schemas of the weather panel."""

from pyspark.sql import types as T

# The twelve fields of a daily observation, in the order of the daily CSV.
OBSERVATION_FIELDS = [
    "city",
    "date",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "weather_code",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
]

# The ten measures of an observation, in file order.
MEASURES = OBSERVATION_FIELDS[2:]

# Measures stored as integers; the rest are doubles.
INTEGER_MEASURES = ["weather_code", "wind_direction_10m_dominant"]
DOUBLE_MEASURES = [c for c in MEASURES if c not in INTEGER_MEASURES]

# The raw history: the observation fields, then what the loader adds.
HISTORY_COLUMNS = OBSERVATION_FIELDS + ["location_id", "source_file", "loaded_at"]

TEMPS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
]
WINDS = ["wind_speed_10m_max", "wind_gusts_10m_max"]

# Measures audited for outliers: temperatures, precipitation and rain, winds.
AUDITED = TEMPS + ["precipitation_sum", "rain_sum"] + WINDS

# Measures that are clipped to their fences (rain stays unclipped).
CLIPPED = TEMPS + WINDS

# The ten model features, in vector slot order.
FEATURES = TEMPS + WINDS + ["rain_sum_log", "temp_lag_1", "temp_lag_2", "temp_rolling_3"]

# Fields whose absence makes a row unusable for any summary.
CRITICAL = ["city", "date", "temperature_2m_max", "temperature_2m_min"]

# Daily arrays an API answer must carry, in request order; the API names the
# weather code `weathercode`.
PAYLOAD_ARRAYS = [
    "time",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "weathercode",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
]


def _measure_type(name):
    return T.IntegerType() if name in INTEGER_MEASURES else T.DoubleType()


# A daily observation with its day parsed: the twelve fields, then location_id.
DAILY_BATCH_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, _measure_type(c)) for c in MEASURES]
    + [T.StructField("location_id", T.LongType())]
)

# The raw history as stored: the day is kept as the text that arrived.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, _measure_type(c)) for c in MEASURES]
    + [
        T.StructField("location_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# One landed CSV line.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# One API request and its answer.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)
