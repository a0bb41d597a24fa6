"""AQI scales, bands and clamps as native Column expressions.

All functions take and return ``Column`` objects, so they run inside
whole-stage code generation with no Python in the execution path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircast import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]`` keeping nulls null (``least``/``greatest`` skip nulls)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def pm25_to_aqi(pm25) -> Column:
    """US AQI of a PM2.5 concentration by the breakpoint table.

    Inside a segment the index is interpolated linearly and rounded half up to
    one decimal.  Null or negative input gives null; a value between two
    segments (such as 9.05) or above the last one gives 500.
    """
    c = _col(pm25)
    expr = F.when(c.isNull() | (c < 0), F.lit(None).cast("double"))
    for c_lo, c_hi, i_lo, i_hi in config.PM25_BREAKPOINTS:
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        value = F.lit(slope) * (c - F.lit(c_lo)) + F.lit(float(i_lo))
        expr = expr.when((c >= c_lo) & (c <= c_hi), F.round(value, 1))
    return expr.otherwise(F.lit(config.AQI_CEILING))


def resolved_aqi(us_aqi="us_aqi", pm25="pm2_5") -> Column:
    """The provider's US index, else the index derived from PM2.5."""
    return F.coalesce(_col(us_aqi), pm25_to_aqi(pm25))


def normalize_aqi(value, pm25="pm2_5") -> Column:
    """Bring an AQI of either scale onto the US scale.

    Above 10 the value is kept as is (no cap).  At most 10 it is read as the
    1-5 provider scale and multiplied by 50, clamped to 0..500.  A missing value
    is filled from PM2.5, where a negative concentration gives 500.
    """
    x = _col(value)
    p = _col(pm25)
    from_pm25 = F.when(p < 0, F.lit(config.AQI_CEILING)).otherwise(pm25_to_aqi(p))
    return (
        F.when(x.isNull(), from_pm25)
        .when(x > 10, x)
        .otherwise(clip(x * 50.0, 0.0, config.AQI_CEILING))
    )


def calibrate_aqi(value, reference=None) -> Column:
    """Pull a stored AQI toward a reference level.

    Above ``1.3 * ref`` the excess is shrunk to 15% and clamped to 0..500;
    below ``0.5 * ref`` the value is averaged with ``ref``; otherwise it is kept.
    ``reference`` may be a column (null means the default reference) or a number.
    """
    x = _col(value)
    if reference is None:
        ref = F.lit(config.DEFAULT_REFERENCE_AQI)
    elif isinstance(reference, (int, float)):
        ref = F.lit(float(reference))
    else:
        ref = F.coalesce(_col(reference), F.lit(config.DEFAULT_REFERENCE_AQI))
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x > ref * 1.3, clip(ref + (x - ref) * 0.15, 0.0, config.AQI_CEILING))
        .when(x < ref * 0.5, (x + ref) / 2.0)
        .otherwise(x)
    )


def aqi_level(value) -> Column:
    """Five-level health band with inclusive upper bounds; null gives ``N/A``."""
    x = _col(value)
    expr = F.when(x.isNull(), F.lit(config.AQI_LEVEL_MISSING))
    for upper, name in config.AQI_LEVELS:
        expr = expr.when(x <= upper, F.lit(name))
    return expr.otherwise(F.lit(config.AQI_LEVEL_TOP))


def level_color(level) -> Column:
    """Display colour of a health level."""
    pairs = []
    for name, colour in config.AQI_LEVEL_COLORS.items():
        pairs += [F.lit(name), F.lit(colour)]
    return F.element_at(F.create_map(*pairs), _col(level))


def aqi_category(value) -> Column:
    """Six closed integer bands; any value outside all of them is Hazardous."""
    x = _col(value)
    expr = None
    for lo, hi, name in config.AQI_CATEGORIES:
        cond = (x >= lo) & (x <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.AQI_CATEGORY_FALLBACK))


def category_order(category) -> Column:
    """Band position 1..6 of a category name."""
    pairs = []
    for i, (_, _, name) in enumerate(config.AQI_CATEGORIES, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.element_at(F.create_map(*pairs), _col(category))


# One advice sentence per health level, including the missing level.
HEALTH_ADVICE = {
    "Good": "Air quality is good; outdoor activity is fine for everyone.",
    "Moderate": "Air quality is acceptable; unusually sensitive people should limit long outdoor exertion.",
    "Unhealthy for Sensitive Groups": "Children, older adults and people with heart or lung conditions should reduce prolonged outdoor exertion.",
    "Unhealthy": "Everyone should reduce prolonged outdoor exertion; sensitive groups should stay indoors.",
    "Hazardous": "Health warning: avoid outdoor activity and keep windows closed.",
    "N/A": "No current reading is available; check again later.",
}


def health_advice(level) -> Column:
    """Advice sentence for a health level."""
    pairs = []
    for name, text in HEALTH_ADVICE.items():
        pairs += [F.lit(name), F.lit(text)]
    return F.element_at(F.create_map(*pairs), _col(level))


def alert_level(value) -> Column:
    """Alert level of a forecast AQI, null below the alert threshold."""
    x = _col(value)
    return (
        F.when(x >= config.ALERT_HAZARDOUS_AQI, F.lit("Hazardous"))
        .when(x >= config.ALERT_UNHEALTHY_AQI, F.lit("Unhealthy"))
        .when(x >= config.ALERT_MIN_AQI, F.lit("Unhealthy for Sensitive Groups"))
    )


def alert_severity(level) -> Column:
    """1..3 severity of an alert level (higher is worse)."""
    pairs = []
    for i, name in enumerate(config.ALERT_LEVELS_BY_SEVERITY, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.element_at(F.create_map(*pairs), _col(level))


def horizon_label(horizon) -> Column:
    """Today, Tomorrow, Day 2, Day 3 for horizons 0..3."""
    return F.element_at(F.array(*[F.lit(s) for s in config.HORIZON_LABELS]), _col(horizon) + 1)
