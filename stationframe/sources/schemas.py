"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Positional layout of the daily observation files (headerless CSV, 8 fields).
OBSERVATION_COLUMNS = (
    "station_id",
    "date_int",
    "element",
    "value",
    "m_flag",
    "q_flag",
    "s_flag",
    "obs_time",
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "value" else T.StringType(), True)
        for name in OBSERVATION_COLUMNS
    ]
)

# One delivered line of a daily delta file, as it lands.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The two elements the temperature analysis uses, daily maximum and minimum.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# Measures of the station-day table that the dependency analysis correlates.
DEPENDENCY_COLUMNS = ("TMAX", "TMIN", "Month", "DayOfYear")
