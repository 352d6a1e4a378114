"""DuckDB SQL stating what each job returns, used by the tests as an independent check.

Each constant runs over views named ``observations``, ``obs_lines`` and
``readings`` and returns the same columns as the job of the same name.
"""

from __future__ import annotations

DEPENDENCY_COLUMNS = ("TMAX", "TMIN", "Month", "DayOfYear")

# A strict yyyyMMdd parse: eight digits naming a real day, else NULL.
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"


def _date(c: str) -> str:
    return _DATE.format(c=c)


_GOOD = "SELECT * FROM observations WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN')"

_RAW = f"""
good AS ({_GOOD}),
raw AS (
  SELECT station_id, date_int,
         avg(CASE WHEN element = 'TMAX' THEN value END) / 10.0::DOUBLE AS TMAX,
         avg(CASE WHEN element = 'TMIN' THEN value END) / 10.0::DOUBLE AS TMIN
  FROM good GROUP BY station_id, date_int)"""

_DAILY = f"""{_RAW},
dated AS (SELECT *, {_date('date_int')} AS d FROM raw),
daily AS (
  SELECT station_id, d AS date, TMAX, TMIN, month(d)::INT AS Month, dayofyear(d)::INT AS DayOfYear
  FROM dated
  WHERE station_id IS NOT NULL AND d IS NOT NULL AND TMAX IS NOT NULL AND TMIN IS NOT NULL)"""

FILTER_QUALITY = "SELECT * FROM observations WHERE q_flag IS NULL"

FILTER_ELEMENTS = "SELECT * FROM observations WHERE element IN ('TMAX', 'TMIN')"

PROJECT_COLUMNS = "SELECT station_id, date_int, element, value FROM observations"

SCALE_TENTHS = (
    "SELECT station_id, date_int, element, value, value / 10.0::DOUBLE AS temp_c FROM observations"
)

SCAN_PARQUET = "SELECT * FROM observations"

PARSE_DATE = f"SELECT DISTINCT date_int, {_date('date_int')} AS date FROM observations"

MONTH_OF_DATE = f"""
SELECT DISTINCT d AS date, month(d)::INT AS Month
FROM (SELECT {_date('date_int')} AS d FROM observations) WHERE d IS NOT NULL"""

DAY_OF_YEAR = f"""
SELECT DISTINCT d AS date, dayofyear(d)::INT AS DayOfYear
FROM (SELECT {_date('date_int')} AS d FROM observations) WHERE d IS NOT NULL"""

RAW_STATION_DAY_PIVOT = f"WITH {_RAW} SELECT * FROM raw"

DROP_INCOMPLETE = f"""WITH {_RAW}
SELECT * FROM raw
WHERE station_id IS NOT NULL AND date_int IS NOT NULL AND TMAX IS NOT NULL AND TMIN IS NOT NULL"""

PIVOT_ELEMENTS = f"""
WITH good AS ({_GOOD})
SELECT station_id, {_date('date_int')} AS date,
       avg(CASE WHEN element = 'TMAX' THEN value END) / 10.0::DOUBLE AS TMAX,
       avg(CASE WHEN element = 'TMIN' THEN value END) / 10.0::DOUBLE AS TMIN
FROM good GROUP BY 1, 2"""

DAILY_TEMPERATURES = f"WITH {_DAILY} SELECT * FROM daily"

TMIN_ABOVE_TMAX = f"WITH {_DAILY} SELECT station_id, date, TMAX, TMIN FROM daily WHERE TMIN > TMAX"

MONTHLY_MEANS = f"""WITH {_DAILY}
SELECT Month, avg(TMAX) AS Avg_TMAX, avg(TMIN) AS Avg_TMIN FROM daily GROUP BY Month ORDER BY Month"""

ASSEMBLE_FEATURES = f"""WITH {_DAILY}
SELECT station_id, date, [TMAX, TMIN, Month::DOUBLE, DayOfYear::DOUBLE] AS features FROM daily"""


def _correlation_cells(source: str) -> str:
    """16 cells of the Pearson matrix of the dependency columns of ``source``."""
    cols = DEPENDENCY_COLUMNS
    stats = [f"stddev_samp({c}) AS sd_{c}" for c in cols]
    stats += [f"covar_samp({a}, {b}) AS cov_{a}_{b}" for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = []
    for a in cols:
        for b in cols:
            if a == b:
                r = "1.0::DOUBLE"
            else:
                x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                r = (f"CASE WHEN sd_{a} > 0 AND sd_{b} > 0 "
                     f"THEN greatest(-1.0, least(1.0, cov_{x}_{y} / (sd_{a} * sd_{b}))) END")
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, ({r})::DOUBLE AS r FROM m")
    return f"m AS (SELECT {', '.join(stats)} FROM {source})", " UNION ALL ".join(cells)


_PEARSON_M, _PEARSON_CELLS = _correlation_cells("daily")
PEARSON_MATRIX = f"WITH {_DAILY}, {_PEARSON_M} {_PEARSON_CELLS}"

_RANKS = ", ".join(
    f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0)::DOUBLE AS {c}"
    for c in DEPENDENCY_COLUMNS
)
_SPEARMAN_M, _SPEARMAN_CELLS = _correlation_cells("ranked")
SPEARMAN_MATRIX = (
    f"WITH {_DAILY}, ranked AS (SELECT {_RANKS} FROM daily), {_SPEARMAN_M} {_SPEARMAN_CELLS}"
)

_STRENGTH = "CASE WHEN r > 0.8 THEN 'high' WHEN r > 0.5 THEN 'moderate' END"

DEPENDENCY_STRENGTH = f"SELECT *, {_STRENGTH} AS strength FROM ({PEARSON_MATRIX})"

TEMPERATURE_DEPENDENCIES = f"""
SELECT 'pearson' AS method, col_a, col_b, r, {_STRENGTH} AS strength FROM ({PEARSON_MATRIX})
UNION ALL
SELECT 'spearman' AS method, col_a, col_b, r, {_STRENGTH} AS strength FROM ({SPEARMAN_MATRIX})"""

DEPENDENCY_REPORT = f"""
SELECT CASE WHEN col_b = 'TMIN' THEN 1 ELSE 2 END AS item, col_a, col_b, r,
       CASE WHEN col_b <> 'TMIN' THEN NULL
            WHEN r > 0.8 THEN 'High Dependency' WHEN r > 0.5 THEN 'Moderate Dependency' END
       AS conclusion
FROM ({PEARSON_MATRIX})
WHERE col_a = 'TMAX' AND col_b IN ('TMIN', 'Month')"""

HISTOGRAM = f"""WITH {_DAILY},
b AS (SELECT min(TMAX) AS lo, max(TMAX) AS hi FROM daily),
binned AS (
  SELECT CASE WHEN hi = lo THEN 0
              ELSE least(floor((TMAX - lo) / (hi - lo) * 30), 29)::INT END AS bin
  FROM daily, b),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT s.bin::INT AS bin, lo + s.bin * (hi - lo) / 30 AS bin_lo, lo + (s.bin + 1) * (hi - lo) / 30 AS bin_hi,
       coalesce(n, 0)::BIGINT AS n
FROM range(30) AS s(bin) CROSS JOIN b LEFT JOIN counts ON counts.bin = s.bin"""

STAGE_ROW_COUNTS = f"""WITH {_DAILY}
SELECT 'loaded' AS stage, (SELECT count(*) FROM observations) AS n
UNION ALL SELECT 'good', (SELECT count(*) FROM good)
UNION ALL SELECT 'raw_pivot', (SELECT count(*) FROM raw)
UNION ALL SELECT 'daily', (SELECT count(*) FROM daily)"""

ROW_COUNTS = """
SELECT 'observations' AS table_name, count(*) AS n FROM observations
UNION ALL SELECT 'obs_lines', count(*) FROM obs_lines
UNION ALL SELECT 'readings', count(*) FROM readings"""

REJECTED_OBSERVATIONS = f"""
WITH scoped AS (
  SELECT *, {_date('date_int')} AS d FROM observations WHERE upper(trim(element)) IN ('TMAX', 'TMIN')),
tagged AS (
  SELECT *, CASE WHEN element NOT IN ('TMAX', 'TMIN') THEN 'miscased_element'
                 WHEN q_flag IS NOT NULL THEN 'flagged'
                 WHEN station_id IS NULL THEN 'no_station'
                 WHEN d IS NULL THEN 'bad_date'
                 WHEN value IS NULL THEN 'no_value' END AS row_reason
  FROM scoped),
complete AS (
  SELECT station_id, date_int FROM tagged WHERE row_reason IS NULL
  GROUP BY station_id, date_int
  HAVING count_if(element = 'TMAX') > 0 AND count_if(element = 'TMIN') > 0)
SELECT station_id, date_int, element, value, m_flag, q_flag, s_flag, obs_time, row_reason AS reason
FROM tagged WHERE row_reason IS NOT NULL
UNION ALL
SELECT t.station_id, t.date_int, element, value, m_flag, q_flag, s_flag, obs_time, 'incomplete_day'
FROM tagged t ANTI JOIN complete c ON t.station_id = c.station_id AND t.date_int = c.date_int
WHERE t.row_reason IS NULL"""

DUPLICATE_ELEMENT_READINGS = f"""
WITH good AS ({_GOOD})
SELECT station_id, date_int, element, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM good GROUP BY station_id, date_int, element HAVING count(*) >= 2"""

# ---------------------------------------------------------------- readings

_MEANS = """
means AS (
  SELECT *, (MinTemp::DOUBLE + MaxTemp::DOUBLE) / 2 AS AvgTemp,
            (Humidity9am::DOUBLE + Humidity3pm::DOUBLE) / 2 AS AvgHumidity,
            (WindSpeed9am::DOUBLE + WindSpeed3pm::DOUBLE) / 2 AS AvgWindSpeed
  FROM readings)"""

_COMPLETE = """
AvgTemp IS NOT NULL AND NOT isnan(AvgTemp) AND AvgHumidity IS NOT NULL AND NOT isnan(AvgHumidity)
AND AvgWindSpeed IS NOT NULL AND NOT isnan(AvgWindSpeed) AND Rainfall IS NOT NULL AND NOT isnan(Rainfall)"""

_CLEAN = f"""{_MEANS},
clean AS (SELECT * FROM means WHERE {_COMPLETE} AND AvgHumidity BETWEEN 0 AND 100)"""

PAIR_MEANS = f"WITH {_MEANS} SELECT row_id, AvgTemp, AvgHumidity, AvgWindSpeed FROM means"

DROP_MISSING_SUBSET = (
    f"WITH {_MEANS} SELECT row_id, AvgTemp, AvgHumidity, AvgWindSpeed, Rainfall FROM means "
    f"WHERE {_COMPLETE}"
)

FILTER_VALID_RANGE = (
    f"WITH {_MEANS} SELECT row_id, AvgHumidity FROM means WHERE AvgHumidity BETWEEN 0 AND 100"
)

CLEAN_READINGS = f"""WITH {_CLEAN}
SELECT row_id, location, obs_date, AvgTemp, AvgHumidity, AvgWindSpeed, Rainfall, RainTomorrow FROM clean"""

READINGS_REJECTED = f"""WITH {_MEANS}
SELECT row_id, CASE WHEN NOT ({_COMPLETE}) THEN 'missing' ELSE 'humidity_range' END AS reason
FROM means WHERE NOT ({_COMPLETE}) OR NOT (AvgHumidity BETWEEN 0 AND 100)"""

READINGS_ROW_COUNTS = f"""WITH {_CLEAN}
SELECT 'loaded' AS stage, (SELECT count(*) FROM readings) AS n
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)"""

READINGS_MONTHLY_MEANS = f"""WITH {_CLEAN}
SELECT month(obs_date)::INT AS Month, count(*) AS n, avg(AvgTemp) AS AvgTemp
FROM clean WHERE obs_date IS NOT NULL GROUP BY 1"""

_LABEL = "CASE WHEN RainTomorrow = 'Yes' THEN 1 ELSE 0 END"

BINARY_LABEL = f"WITH {_CLEAN} SELECT row_id, RainTomorrow, ({_LABEL})::INT AS RainTomorrowBinary FROM clean"

RAIN_LABEL_COUNTS = f"""WITH {_CLEAN}
SELECT ({_LABEL})::INT AS RainTomorrowBinary, count(*) AS n FROM clean GROUP BY 1"""


def _describe(source: str, cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM {source}"
        for c in cols
    )


DESCRIBE_COLUMNS = (
    f"WITH {_CLEAN} {_describe('clean', ('AvgTemp', 'AvgHumidity', 'AvgWindSpeed', 'Rainfall'))}"
)

# Split draw: the first 13 hex digits of md5('split:42:<row_id>') over 16^13; train below 0.8.
_SPLIT = (
    "CASE WHEN ('0x' || substr(md5(concat_ws(':', 'split', '42', CAST(row_id AS VARCHAR))), 1, 13))"
    "::BIGINT / 4503599627370496.0 < 0.8 THEN 'train' ELSE 'test' END"
)

TRAIN_TEST_SPLIT = f"WITH {_CLEAN} SELECT row_id, {_SPLIT} AS split FROM clean"


def _ols(source: str) -> str:
    """Intercept and slopes of Rainfall on the three means, by Cramer's rule on covariances."""
    x = ("AvgTemp", "AvgHumidity", "AvgWindSpeed")
    return f"""
cov AS (
  SELECT avg(Rainfall) AS my, avg({x[0]}) AS m1, avg({x[1]}) AS m2, avg({x[2]}) AS m3,
         covar_samp({x[0]}, {x[0]}) AS s11, covar_samp({x[0]}, {x[1]}) AS s12,
         covar_samp({x[0]}, {x[2]}) AS s13, covar_samp({x[1]}, {x[1]}) AS s22,
         covar_samp({x[1]}, {x[2]}) AS s23, covar_samp({x[2]}, {x[2]}) AS s33,
         covar_samp({x[0]}, Rainfall) AS s1y, covar_samp({x[1]}, Rainfall) AS s2y,
         covar_samp({x[2]}, Rainfall) AS s3y
  FROM {source}),
det AS (
  SELECT *, s11 * (s22 * s33 - s23 * s23) - s12 * (s12 * s33 - s23 * s13)
            + s13 * (s12 * s23 - s22 * s13) AS d FROM cov),
beta AS (
  SELECT *, (s1y * (s22 * s33 - s23 * s23) - s12 * (s2y * s33 - s23 * s3y)
             + s13 * (s2y * s23 - s22 * s3y)) / d AS b1,
            (s11 * (s2y * s33 - s23 * s3y) - s1y * (s12 * s33 - s23 * s13)
             + s13 * (s12 * s3y - s2y * s13)) / d AS b2,
            (s11 * (s22 * s3y - s2y * s23) - s12 * (s12 * s3y - s2y * s13)
             + s1y * (s12 * s23 - s22 * s13)) / d AS b3
  FROM det),
model AS (SELECT my - b1 * m1 - b2 * m2 - b3 * m3 AS b0, b1, b2, b3 FROM beta)"""


_PREDICT = "b0 + b1 * AvgTemp + b2 * AvgHumidity + b3 * AvgWindSpeed"

LINEAR_FIT = f"""WITH {_CLEAN}, {_ols('clean')}
SELECT 'intercept' AS term, b0 AS estimate FROM model
UNION ALL SELECT 'AvgTemp', b1 FROM model
UNION ALL SELECT 'AvgHumidity', b2 FROM model
UNION ALL SELECT 'AvgWindSpeed', b3 FROM model"""

LINEAR_PREDICT = f"""WITH {_CLEAN}, {_ols('clean')}
SELECT row_id, Rainfall, {_PREDICT} AS prediction FROM clean, model"""

REGRESSION_RMSE = f"""WITH {_CLEAN}, {_ols('clean')}
SELECT count(*) AS n, sqrt(avg(power(Rainfall - ({_PREDICT}), 2))) AS rmse FROM clean, model"""

PREDICTION_STATISTICS = f"""WITH {_CLEAN}, {_ols('clean')},
scored AS (SELECT Rainfall, {_PREDICT} AS prediction FROM clean, model)
{_describe('scored', ('Rainfall', 'prediction'))}"""

_SPLIT_CLEAN = f"{_CLEAN}, split AS (SELECT *, {_SPLIT} AS split FROM clean), train AS (SELECT * FROM split WHERE split = 'train')"

RAINFALL_MODEL = f"""WITH {_SPLIT_CLEAN}, {_ols('train')}
SELECT row_id, split, Rainfall, {_PREDICT} AS prediction FROM split, model"""

RAINFALL_REGRESSION_ANALYSIS = f"""WITH {_SPLIT_CLEAN}, {_ols('train')},
test_rmse AS (
  SELECT sqrt(avg(power(Rainfall - ({_PREDICT}), 2))) AS v FROM split, model WHERE split = 'test')
SELECT 'intercept' AS term, b0 AS value FROM model
UNION ALL SELECT 'AvgTemp', b1 FROM model
UNION ALL SELECT 'AvgHumidity', b2 FROM model
UNION ALL SELECT 'AvgWindSpeed', b3 FROM model
UNION ALL SELECT 'test_rmse', v FROM test_rmse"""

# ---------------------------------------------------------------- delivered lines

_TEXT = r"regexp_replace(line, '\r$', '')"


def _field(i: int) -> str:
    return f"nullif(nullif(p[{i}], ''), '\"\"')"


PARSE_OBS_LINES = f"""
WITH l AS (
  SELECT line_id, file_name, received_at,
         string_split(CASE WHEN line_no = 1 THEN regexp_replace({_TEXT}, '^\\x{{FEFF}}', '')
                           ELSE {_TEXT} END, ',') AS p
  FROM obs_lines WHERE {_TEXT} <> '')
SELECT line_id, file_name, received_at,
       {_field(1)} AS station_id, {_field(2)} AS date_int, {_field(3)} AS element,
       CASE WHEN regexp_full_match({_field(4)}, '[+-]?[0-9]+') THEN try_cast({_field(4)} AS INTEGER) END
         AS value,
       {_field(5)} AS m_flag, {_field(6)} AS q_flag, {_field(7)} AS s_flag, {_field(8)} AS obs_time
FROM l"""

MALFORMED_LINES = f"""
WITH l AS (SELECT line_id, file_name, line_no, {_TEXT} AS t FROM obs_lines),
s AS (SELECT *, string_split(t, ',') AS p FROM l),
r AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN t = '' THEN 'empty'
              WHEN len(p) <> 8 THEN 'field_count'
              WHEN p[4] <> '' AND NOT coalesce(regexp_full_match(p[4], '-?[0-9]+')
                   AND try_cast(p[4] AS INTEGER) IS NOT NULL, false) THEN 'bad_value' END AS reason
  FROM s)
SELECT * FROM r WHERE reason IS NOT NULL"""

STATION_COVERAGE = f"""
WITH u AS (
  SELECT * FROM observations
  WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL
    AND regexp_full_match(date_int, '[0-9]{{8}}') AND value IS NOT NULL),
d AS (
  SELECT station_id, {_date('date_int')} AS date,
         count_if(element = 'TMAX') AS t_max, count_if(element = 'TMIN') AS t_min
  FROM u GROUP BY station_id, date_int)
SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       count_if(t_max > 0 AND t_min > 0) AS complete_days, count_if(t_max > 0) AS tmax_days,
       count_if(t_min > 0) AS tmin_days,
       count_if(t_max > 0 AND t_min > 0) / count(*) AS completeness
FROM d WHERE date IS NOT NULL GROUP BY station_id"""

PRECIPITATION_MONTHLY_TOTALS = f"""
WITH d AS (
  SELECT station_id, {_date('date_int')} AS date, avg(value) / 10.0::DOUBLE AS mm
  FROM observations
  WHERE q_flag IS NULL AND element = 'PRCP' AND station_id IS NOT NULL
    AND regexp_full_match(date_int, '[0-9]{{8}}') AND value IS NOT NULL AND value <> -9999
  GROUP BY station_id, date_int)
SELECT station_id, strftime(date, '%Y-%m') AS month, count(*) AS days, sum(mm) AS total_mm,
       max(mm) AS max_day_mm
FROM d WHERE date IS NOT NULL GROUP BY 1, 2"""

RESENT_LINES = f"""
WITH l AS (SELECT file_name, received_at, {_TEXT} AS text FROM obs_lines WHERE {_TEXT} <> ''),
f AS (SELECT text, min(received_at) AS first_received FROM l GROUP BY text)
SELECT file_name, min(received_at) AS received_at, count(*) AS n_lines,
       count_if(received_at > first_received) AS n_resent
FROM l JOIN f USING (text) GROUP BY file_name"""

APPROX_TMAX_QUANTILES = f"""WITH {_DAILY},
s AS (SELECT TMAX, row_number() OVER (ORDER BY TMAX) AS k FROM daily),
n AS (SELECT count(*) AS n FROM daily),
qs AS (SELECT unnest([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[]) AS q)
SELECT qs.q, s.TMAX AS tmax
FROM qs CROSS JOIN n JOIN s ON s.k = greatest(1, ceil(qs.q * n.n))::BIGINT"""

# The archive after the latest delivery of every station, day and element replaced what it held.
ARCHIVE_UPDATE = f"""
WITH p AS (
  SELECT line_id, received_at,
         string_split(trim(regexp_replace(line, '^\\x{{FEFF}}', ''), ' ' || chr(13)), ',') AS f
  FROM obs_lines WHERE line_id NOT IN (SELECT line_id FROM ({MALFORMED_LINES}))),
t AS (SELECT line_id, received_at, [CASE WHEN x NOT IN ('', '""') THEN x END FOR x IN f] AS f FROM p),
d AS (
  SELECT f[1] AS station_id, f[2] AS date_int, f[3] AS element, try_cast(f[4] AS INTEGER) AS value,
         f[5] AS m_flag, f[6] AS q_flag, f[7] AS s_flag, f[8] AS obs_time
  FROM t WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL AND f[3] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f[1], f[2], f[3] ORDER BY received_at DESC, line_id DESC) = 1)
SELECT station_id, date_int, element, value, m_flag, q_flag, s_flag, obs_time
FROM observations o
WHERE NOT EXISTS (FROM d WHERE d.station_id = o.station_id AND d.date_int = o.date_int AND d.element = o.element)
UNION ALL SELECT * FROM d"""


SUSPECT_TEMPERATURES = """
WITH g AS (
  SELECT station_id, try_strptime(date_int, '%Y%m%d')::DATE AS date, element, value
  FROM observations
  WHERE q_flag IS NULL AND element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND station_id IS NOT NULL
    AND regexp_full_match(date_int, '[0-9]{8}')),
m AS (SELECT *, month(date) AS month FROM g WHERE date IS NOT NULL),
u AS (SELECT station_id, element, month, median(value)::DOUBLE AS usual, count(*) AS n FROM m GROUP BY ALL),
s AS (SELECT station_id, element, month, usual, greatest(median(abs(value - usual)), 5)::DOUBLE AS spread
      FROM m JOIN u USING (station_id, element, month) WHERE n >= 10 GROUP BY ALL)
SELECT station_id, date, element, value, usual, spread
FROM m JOIN s USING (station_id, element, month) WHERE abs(value - usual) > 6 * spread"""

CLIMATE_DASHBOARD = f"""
WITH {_DAILY},
d AS (SELECT *, substr(station_id, 1, 2) AS country, substr(station_id, 3, 1) AS network,
             date_trunc('month', date)::DATE AS first_day FROM daily)
SELECT CASE grouping(country, network) WHEN 0 THEN 'network' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, network, first_day AS month, count(DISTINCT station_id) AS n_stations, count(*) AS n_days,
       avg(TMAX) AS Avg_TMAX, avg(TMIN) AS Avg_TMIN, max(TMAX) AS max_TMAX, min(TMIN) AS min_TMIN
FROM d GROUP BY GROUPING SETS ((first_day, country, network), (first_day, country), (first_day))"""

# The archive with all lines applied, under the name that the daily statement reads.
_UPDATED = ARCHIVE_UPDATE.replace("FROM observations o", "FROM delivered_before o")
DAILY_TABLE_REFRESH = f"""
WITH delivered_before AS (SELECT * FROM observations), observations AS ({_UPDATED})
SELECT * FROM ({DAILY_TEMPERATURES})"""
