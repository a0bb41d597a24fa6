"""Exploratory analysis jobs: band mix, correlations, trend line, weekday-hour patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast import config
from aircast.operators import analysis as an
from aircast.operators import daily
from aircast.operators import readings as rd
from aircast.plans.sqlparts import KNOWN_CTE, category
from aircast.sources import tables
from aircast.session import work_path


def _shown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.shown_values(tables.readings(spark, data_dir), tables.stations(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station's readings in each of the six AQI bands."""
    return an.category_mix(tables.readings(spark, data_dir))


CATEGORY_MIX_SQL = f"""
WITH v AS (SELECT station_id, {category('coalesce(us_aqi, aqi)')} AS category FROM air_readings
           WHERE coalesce(us_aqi, aqi) IS NOT NULL),
bands AS (SELECT * FROM (VALUES (1, 'Good'), (2, 'Moderate'), (3, 'Unhealthy for Sensitive Groups'),
          (4, 'Unhealthy'), (5, 'Very Unhealthy'), (6, 'Hazardous')) t(band_order, category)),
st AS (SELECT station_id, count(*) AS n FROM v GROUP BY station_id),
c AS (SELECT station_id, category, count(*) AS k FROM v GROUP BY 1, 2)
SELECT st.station_id, CAST(b.band_order AS INTEGER) AS band_order, b.category,
       100.0 * coalesce(c.k, 0) / st.n AS percent
FROM st CROSS JOIN bands b LEFT JOIN c ON c.station_id = st.station_id AND c.category = b.category
"""


def _corr_sql(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among display AQI and the eight pollutants per station."""
    return an.correlation_matrix(tables.readings(spark, data_dir))


CORRELATION_MATRIX_SQL = "WITH v AS (SELECT *, coalesce(us_aqi, aqi) AS aqi_display FROM air_readings)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT station_id, '{x}' AS var_x, '{y}' AS var_y, "
        + (f"CASE WHEN ({_corr_sql(x, y)}) IS NOT NULL THEN 1.0 END" if x == y else _corr_sql(x, y))
        + " AS r FROM v GROUP BY station_id"
        for x in an.VARIABLES for y in an.VARIABLES
    )


def pm25_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of display AQI on PM2.5 per station."""
    return an.pm25_trend_line(tables.readings(spark, data_dir))


PM25_TREND_LINE_SQL = """
WITH v AS (SELECT station_id, coalesce(us_aqi, aqi) AS y, pm2_5 AS x FROM air_readings
           WHERE coalesce(us_aqi, aqi) IS NOT NULL AND pm2_5 IS NOT NULL)
SELECT station_id, count(*) AS n,
  CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM v GROUP BY station_id
"""


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean display AQI by local weekday (rows) and hour (columns) per station."""
    return an.weekday_hour_pivot(an.slot_means(_shown(spark, data_dir)))


_SLOTS_CTE = f"""
{KNOWN_CTE.strip()},
sv AS (SELECT station_id, CAST(isodow(timezone(tz, timestamp)) - 1 AS INTEGER) AS weekday_no,
              CAST(hour(timezone(tz, timestamp)) AS INTEGER) AS hour, coalesce(us_aqi, aqi) AS v
       FROM known WHERE coalesce(us_aqi, aqi) IS NOT NULL),
slots AS (SELECT station_id, weekday_no, hour, avg(v) AS mean FROM sv GROUP BY 1, 2, 3)"""

WEEKDAY_HOUR_PIVOT_SQL = f"""
WITH {_SLOTS_CTE.strip()},
grid AS (SELECT s.station_id, w.weekday_no, w.weekday FROM (SELECT DISTINCT station_id FROM slots) s
         CROSS JOIN (VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun'))
         w(weekday_no, weekday))
SELECT g.station_id, CAST(g.weekday_no AS INTEGER) AS weekday_no, g.weekday,
  {", ".join(f"max(CASE WHEN s.hour = {h} THEN s.mean END) AS h{h:02d}" for h in range(24))}
FROM grid g LEFT JOIN slots s ON s.station_id = g.station_id AND s.weekday_no = g.weekday_no
GROUP BY g.station_id, g.weekday_no, g.weekday
"""


def pollutant_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight pollutants ranked by absolute correlation with display AQI per station."""
    return an.pollutant_drivers(tables.readings(spark, data_dir))


POLLUTANT_DRIVERS_SQL = "WITH v AS (SELECT *, coalesce(us_aqi, aqi) AS aqi_display FROM air_readings),\nc AS (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT station_id, '{p}' AS pollutant, {_corr_sql('aqi_display', p)} AS r FROM v GROUP BY station_id"
        for p in config.POLLUTANTS
    ) + """)
SELECT station_id, pollutant, r,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY abs(r) DESC NULLS LAST, pollutant) AS INTEGER) AS rank
FROM c
"""


def extreme_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-hour slots with the highest and lowest mean display AQI per station."""
    return an.extreme_slots(an.slot_means(_shown(spark, data_dir)))


EXTREME_SLOTS_SQL = f"""
WITH {_SLOTS_CTE.strip()},
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mean DESC, weekday_no, hour) AS rp,
             row_number() OVER (PARTITION BY station_id ORDER BY mean ASC, weekday_no, hour) AS rl FROM slots)
SELECT a.station_id, a.weekday_no AS peak_weekday, a.hour AS peak_hour, a.mean AS peak_mean,
       b.weekday_no AS low_weekday, b.hour AS low_hour, b.mean AS low_mean
FROM p a JOIN p b ON a.station_id = b.station_id AND a.rp = 1 AND b.rl = 1
"""


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of up to 2,500 complete PM2.5 and AQI pairs per station."""
    return an.seeded_sample(tables.readings(spark, data_dir))


def eda_tables(spark: SparkSession, data_dir: str, shown: DataFrame) -> dict[str, DataFrame]:
    """The analysis tables behind the summary: daily trend, band mix, drivers, weekday-hour slots.

    ``shown`` has the values of ``shown_values``, from which all but the band mix and the drivers come.
    """
    readings, registered = tables.readings(spark, data_dir), tables.stations(spark, data_dir).select("station_id")
    slots = an.slot_means(shown)
    days = daily.daily_shown_means(shown)
    return {
        "daily_means": days,
        "daily_trend": daily.daily_trend(days),
        "category_mix": an.category_mix(readings).join(registered, "station_id", "left_semi"),
        "drivers": an.pollutant_drivers(readings).join(registered, "station_id", "left_semi"),
        "weekday_hour": an.weekday_hour_pivot(slots),
        "extremes": an.extreme_slots(slots),
    }


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station exploratory summary (the returned part of the report job)."""
    t = eda_tables(spark, data_dir, _shown(spark, data_dir))
    return an.eda_summary(t["daily_means"], t["category_mix"], t["drivers"], t["extremes"])


def eda_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exploratory report job.

    Writes the daily trend, band mix, driver and weekday-hour tables as Parquet
    and the summary as one JSON document per station under ``output_dir``
    (a fresh folder under the shared checkpoint folder by default), then
    returns the summary read back from its documents.
    """
    out = output_dir or work_path(spark, "eda_report")

    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(table.schema).parquet(f"{out}/{name}")

    # Everything further is built from written tables, so that each aggregate over the readings runs once.
    shown = written("shown_values", _shown(spark, data_dir))
    t = {name: written(name, table) for name, table in eda_tables(spark, data_dir, shown).items()}
    summary = an.eda_summary(t["daily_means"], t["category_mix"], t["drivers"], t["extremes"])
    summary.write.mode("overwrite").json(f"{out}/summary")
    return spark.read.schema(summary.schema).json(f"{out}/summary")


EDA_REPORT_SQL = f"""
WITH {_SLOTS_CTE.strip()},
dv AS (SELECT station_id, CAST(timezone(tz, timestamp) AS DATE) AS date, coalesce(us_aqi, aqi) AS v
       FROM known WHERE coalesce(us_aqi, aqi) IS NOT NULL),
dm AS (SELECT station_id, date, avg(v) AS m FROM dv GROUP BY 1, 2),
dspan AS (SELECT station_id, max(date) AS latest_date FROM dv GROUP BY 1),
d AS (SELECT s.station_id, s.latest_date, (SELECT m FROM dm WHERE dm.station_id = s.station_id AND dm.date = s.latest_date) AS latest_mean,
             (SELECT avg(m) FROM dm WHERE dm.station_id = s.station_id) AS mean_daily,
             (SELECT max(m) FROM dm WHERE dm.station_id = s.station_id) AS peak_daily FROM dspan s),
cat AS (SELECT station_id, {category('v')} AS category FROM dv),
catn AS (SELECT station_id, category, count(*) AS k,
           CASE category WHEN 'Good' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Unhealthy for Sensitive Groups' THEN 3
             WHEN 'Unhealthy' THEN 4 WHEN 'Very Unhealthy' THEN 5 ELSE 6 END AS bo FROM cat GROUP BY 1, 2),
topcat AS (SELECT station_id, arg_min(category, (-k, bo)) AS top_category FROM catn GROUP BY 1),
kv AS (SELECT *, coalesce(us_aqi, aqi) AS aqi_display FROM known),
corr AS (
""" + "\nUNION ALL\n".join(
    f"SELECT station_id, '{p}' AS pollutant, {i} AS po, {_corr_sql('aqi_display', p)} AS r FROM kv GROUP BY station_id"
    for i, p in enumerate(config.POLLUTANTS)
) + """),
topd AS (SELECT station_id, arg_min(pollutant, (-abs(r), po)) AS top_driver, arg_min(r, (-abs(r), po)) AS top_corr
         FROM corr WHERE r IS NOT NULL GROUP BY 1),
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mean DESC, weekday_no, hour) AS rp,
             row_number() OVER (PARTITION BY station_id ORDER BY mean ASC, weekday_no, hour) AS rl FROM slots),
ex AS (SELECT a.station_id, a.weekday_no AS peak_weekday, a.hour AS peak_hour,
              b.weekday_no AS low_weekday, b.hour AS low_hour
       FROM p a JOIN p b ON a.station_id = b.station_id AND a.rp = 1 AND b.rl = 1)
SELECT d.station_id, d.latest_date, d.latest_mean, d.mean_daily, d.peak_daily, tc.top_category, td.top_driver,
       td.top_corr, ex.peak_weekday, ex.peak_hour, ex.low_weekday, ex.low_hour
FROM d LEFT JOIN topcat tc USING (station_id) LEFT JOIN topd td USING (station_id) LEFT JOIN ex USING (station_id)
"""


EDA_SUMMARY_SQL = EDA_REPORT_SQL
