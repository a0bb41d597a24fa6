"""Forecast tables: daily forecasts, alerts, hourly curves, outlooks, reports and documents.

A forecast is a long table ``(station_id, horizon, date, aqi)`` with horizons
0 (today) to 3.  Everything downstream is a per-station aggregate or a fixed
expansion (3 days x 24 hours), so the work grows linearly with stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast import config
from aircast.functions import aqi as aqi_fn
from aircast.functions import stats
from aircast.functions import timefmt


def recent_days_forecast(clean: DataFrame, tz_col: str = "timezone") -> DataFrame:
    """A stand-in forecast from observed days: horizon ``h`` is the mean value on
    local date ``D - 3 + h``, where ``D`` is the station's last date with readings.

    Used where a forecast table is needed without a trained model, and as the
    naive benchmark for the trained forecasters.
    """
    v = clean.select("station_id", timefmt.local_date("timestamp", tz_col).alias("date"),
                     F.coalesce(F.col("us_aqi"), F.col("aqi")).alias("value"))
    daily = v.groupBy("station_id", "date").agg(stats.exact_mean("value").alias("aqi"))
    last = daily.groupBy("station_id").agg(F.max("date").alias("_d"))
    grid = last.select("station_id", "_d", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("horizon"))
    grid = grid.withColumn("date", F.date_add("_d", F.col("horizon") - 3))
    out = grid.join(daily, ["station_id", "date"], "left")
    return out.select("station_id", F.col("horizon").cast("int"), "date", "aqi")


def alerts(forecast: DataFrame) -> DataFrame:
    """Forecast days 1-3 whose AQI reaches the alert threshold, with level and label."""
    df = forecast.where((F.col("horizon") >= 1) & (F.col("aqi") >= config.ALERT_MIN_AQI))
    return df.select("station_id", "horizon", aqi_fn.horizon_label("horizon").alias("label"), "aqi",
                     aqi_fn.alert_level("aqi").alias("level"))


def alert_rollup(alert_rows: DataFrame) -> DataFrame:
    """Worst alert level per station and its alert days in horizon order."""
    g = alert_rows.groupBy("station_id").agg(
        F.max_by("level", aqi_fn.alert_severity("level")).alias("worst_level"),
        F.count(F.lit(1)).cast("int").alias("alert_count"),
        F.sort_array(F.collect_list(F.struct("horizon", "label"))).alias("_days"),
    )
    return g.select("station_id", "worst_level", "alert_count",
                    F.array_join(F.transform("_days", lambda d: d["label"]), ", ").alias("days"))


def hourly_curve(forecast: DataFrame, as_of) -> DataFrame:
    """72 hourly points per station: day ``d`` (1..3) repeated over 24 hours starting at
    the current hour plus ``d`` days.  ``as_of`` is a timestamp column."""
    start = F.date_trunc("hour", as_of)
    days = forecast.where(F.col("horizon").between(1, 3)).select("station_id", "horizon", "aqi")
    hours = days.select("station_id", "horizon", "aqi", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"))
    offset = F.make_dt_interval(F.col("horizon"), F.col("k"))
    return hours.select(
        "station_id", (start + offset).alias("curve_time"), "horizon", "aqi",
        F.concat(F.lit("Day "), F.col("horizon").cast("string")).alias("label"),
    )


def outlook(forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """Mean of days 1-3 and today's forecast against the current observation.

    ``observed`` has ``(station_id, observed)``.  More than 5 above is
    ``above``, more than 5 below is ``below``, otherwise ``aligned``.
    """
    g = forecast.groupBy("station_id").agg(
        stats.exact_mean(F.when(F.col("horizon") >= 1, F.col("aqi"))).alias("mean_next3"),
        F.max(F.when(F.col("horizon") == 0, F.col("aqi"))).alias("_today"),
    )
    df = g.join(observed, "station_id", "left")
    delta = F.col("_today") - F.col("observed")
    trend = F.when(delta > 5, F.lit("above")).when(delta < -5, F.lit("below")).when(delta.isNotNull(), F.lit("aligned"))
    return df.select("station_id", "mean_next3", delta.alias("delta"), trend.alias("trend"))


def report(forecast: DataFrame, stations: DataFrame, as_of) -> DataFrame:
    """Four report rows per station: window label, local date from ``as_of``, AQI, band, advice."""
    df = forecast.join(stations.select("station_id", "timezone"), "station_id", "inner")
    today = timefmt.local_date(as_of, "timezone")
    band = aqi_fn.aqi_level("aqi")
    return df.select(
        "station_id", "horizon", aqi_fn.horizon_label("horizon").alias("window"),
        F.date_add(today, F.col("horizon")).alias("date"), "aqi", band.alias("band"),
        aqi_fn.health_advice(band).alias("advice"),
    )


def documents(forecast: DataFrame, alert_rows: DataFrame, model_name) -> DataFrame:
    """One nested forecast document per station (and scenario, when present).

    Fields: model, today's value and band, the date and prediction arrays,
    their three-day slices and the alerts.  ``model_name`` is a column.
    """
    keys = ["station_id"] + (["scenario_id"] if "scenario_id" in forecast.columns else [])
    g = forecast.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("horizon", "date", "aqi"))).alias("_f"))
    a = alert_rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("horizon", "label", "aqi", "level"))).alias("_a"))
    df = g.join(a, keys, "left").withColumn("model", model_name)
    dates = F.transform("_f", lambda r: F.date_format(r["date"], "yyyy-MM-dd"))
    preds = F.transform("_f", lambda r: r["aqi"])
    today = F.get(F.col("_f"), 0)["aqi"]
    doc = F.struct(
        F.col("model").alias("model"),
        today.alias("current_aqi"),
        aqi_fn.aqi_level(today).alias("current_level"),
        dates.alias("dates"),
        preds.alias("predictions"),
        F.slice(dates, 2, 3).alias("forecast_dates"),
        F.slice(preds, 2, 3).alias("forecast_predictions"),
        F.coalesce(F.transform("_a", lambda r: F.struct(r["label"].alias("day"), r["aqi"].alias("aqi"),
                                                        r["level"].alias("level"))),
                   F.array().cast("array<struct<day:string,aqi:double,level:string>>")).alias("alerts"),
    )
    return df.select(*keys, doc.alias("document"))


def observed_vs_forecast(history: DataFrame, curve: DataFrame, stations: DataFrame) -> DataFrame:
    """Observed daily history beside the hourly curve averaged per local date, in one long table."""
    c = curve.join(stations.select("station_id", "timezone"), "station_id", "inner")
    fc = c.groupBy("station_id", timefmt.local_date("curve_time", "timezone").alias("date")).agg(
        stats.exact_mean("aqi").alias("aqi"))
    obs = history.select("station_id", "date", "aqi")
    return (obs.withColumn("series", F.lit("observed"))
            .unionByName(fc.withColumn("series", F.lit("forecast")))
            .select("station_id", "series", "date", "aqi"))


def scenario_overrides(scenarios: DataFrame) -> DataFrame:
    """Allowed what-if overrides: trimmed lower-case pollutant keys among the six allowed,
    non-null values clamped to ``[0, limit]``; a repeated pollutant keeps the larger value."""
    entries = scenarios.select("scenario_id", F.explode("overrides").alias("key", "value"))
    limits = F.create_map(*sum([[F.lit(k), F.lit(v)] for k, v in config.SCENARIO_LIMITS.items()], []))
    key = F.lower(F.trim("key"))
    df = entries.select("scenario_id", key.alias("pollutant"), "value").withColumn(
        "_hi", F.element_at(limits, F.col("pollutant")))
    df = df.where(F.col("_hi").isNotNull() & F.col("value").isNotNull())
    df = df.withColumn("value", F.least(F.greatest(F.col("value"), F.lit(0.0)), F.col("_hi")))
    return df.groupBy("scenario_id", "pollutant").agg(F.max("value").alias("value"))


def scoring_inputs(latest_rows: DataFrame, scenarios: DataFrame, overrides: DataFrame, as_of) -> DataFrame:
    """The 18 model inputs per station and scenario.

    Start from each station's newest feature row.  An override replaces its
    pollutant (the stored AQI is not recomputed from it).  ``aqi`` is the
    stored value brought onto the US scale (0 when missing).  Calendar inputs
    come from ``as_of`` in the station's zone, not from the row's time.
    Missing lag and rolling inputs take the current AQI; missing pollutants 0.

    Scenarios are a small fixed table (they do not grow with the readings), so
    they are gathered into one array row, broadcast and exploded per station.
    """
    per_scn = scenarios.select("scenario_id").join(
        overrides.groupBy("scenario_id").agg(F.map_from_entries(F.collect_list(F.struct("pollutant", "value"))).alias("ov")),
        "scenario_id", "left")
    bundle = per_scn.agg(F.collect_list(F.struct("scenario_id", "ov")).alias("_scn")).withColumn("_k", F.lit(0))
    rows = latest_rows.withColumn("_k", F.lit(0)).join(F.broadcast(bundle), "_k").drop("_k")
    rows = rows.select("*", F.explode("_scn").alias("_s")).drop("_scn")
    rows = rows.withColumn("scenario_id", F.col("_s.scenario_id")).withColumn("_ov", F.col("_s.ov")).drop("_s")
    aqi_now = F.coalesce(aqi_fn.normalize_aqi(F.col("aqi"), "pm2_5"), F.lit(0.0))
    local = timefmt.local_time(as_of, "timezone")
    cal = timefmt.calendar_columns(local)
    cols = {}
    for c in config.FEATURE_COLUMNS:
        if c == "aqi":
            cols[c] = aqi_now
        elif c in cal:
            cols[c] = cal[c].cast("double")
        elif c in config.POLLUTANTS:
            base = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in latest_rows.columns else F.lit(0.0)
            cols[c] = F.coalesce(F.element_at(F.col("_ov"), F.lit(c)), base) if c in config.SCENARIO_LIMITS else base
        else:
            cols[c] = F.coalesce(F.col(c).cast("double"), aqi_now) if c in latest_rows.columns else aqi_now
    out = rows.select("station_id", "scenario_id", "timezone", "reference_aqi", *[v.alias(k) for k, v in cols.items()])
    return out


def forecast_rows(scored: DataFrame, stations: DataFrame, as_of, calibrate: bool = True) -> DataFrame:
    """Daily forecasts from per-horizon raw predictions.

    ``scored`` has ``(station_id, scenario_id, model, horizon, raw_aqi)``.  The
    served value is floored at 1 and then calibrated toward the station's
    reference; dates count from the local date of ``as_of``.
    """
    df = scored.join(stations.select("station_id", "timezone", "reference_aqi"), "station_id", "inner")
    floored = F.greatest(F.col("raw_aqi"), F.lit(1.0))
    served = aqi_fn.calibrate_aqi(floored, "reference_aqi") if calibrate else floored
    today = timefmt.local_date(as_of, "timezone")
    return df.select("station_id", "scenario_id", "model", "horizon",
                     F.date_add(today, F.col("horizon")).alias("date"), "raw_aqi", served.alias("aqi"))
