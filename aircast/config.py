"""Fixed settings of the forecasting application.

Values that define results (breakpoints, band limits, feature order, model
names, promotion limits) live here together so that every job agrees on them.
"""

from __future__ import annotations

# US EPA PM2.5 breakpoints (2024 revision): (C_lo, C_hi, I_lo, I_hi) per segment,
# concentration in ug/m3 and index values; a value between or above all segments
# maps to the top of the index scale.
PM25_BREAKPOINTS = [
    (0.0, 9.0, 0, 50),
    (9.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 125.4, 151, 200),
    (125.5, 225.4, 201, 300),
    (225.5, 325.4, 301, 400),
    (325.5, 425.4, 401, 500),
]
AQI_CEILING = 500.0

# Five health levels (inclusive upper bounds) used for the current reading and forecasts.
AQI_LEVELS = [
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy for Sensitive Groups"),
    (200.0, "Unhealthy"),
]
AQI_LEVEL_TOP = "Hazardous"
AQI_LEVEL_MISSING = "N/A"

# Display colour of each health level.
AQI_LEVEL_COLORS = {
    "Good": "#00e400",
    "Moderate": "#ffff00",
    "Unhealthy for Sensitive Groups": "#ff7e00",
    "Unhealthy": "#ff0000",
    "Hazardous": "#7e0023",
    "N/A": "#9e9e9e",
}

# Six closed integer bands of the exploratory analysis, in band order.
AQI_CATEGORIES = [
    (0, 50, "Good"),
    (51, 100, "Moderate"),
    (101, 150, "Unhealthy for Sensitive Groups"),
    (151, 200, "Unhealthy"),
    (201, 300, "Very Unhealthy"),
    (301, 500, "Hazardous"),
]
AQI_CATEGORY_FALLBACK = "Hazardous"

# Forecast alerts: minimum AQI that raises an alert and the level thresholds.
ALERT_MIN_AQI = 101.0
ALERT_UNHEALTHY_AQI = 150.0
ALERT_HAZARDOUS_AQI = 200.0
ALERT_LEVELS_BY_SEVERITY = ["Unhealthy for Sensitive Groups", "Unhealthy", "Hazardous"]
HORIZON_LABELS = ["Today", "Tomorrow", "Day 2", "Day 3"]

# Calibration reference AQI used when a station has none.
DEFAULT_REFERENCE_AQI = 96.0

# The 18 model inputs, in the order every model sees them.
FEATURE_COLUMNS = [
    "aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
    "hour", "day_of_week", "month", "is_weekend",
    "aqi_lag_1", "aqi_lag_24", "aqi_lag_48", "aqi_lag_72", "aqi_rolling_24",
]
POLLUTANTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
TARGET_COLUMNS = ["target_day_0", "target_day_1", "target_day_2", "target_day_3"]
HORIZONS = [0, 1, 2, 3]
HOURLY_LAGS = [1, 24, 48, 72]
ROLLING_ROWS = 24

# Registry names in configured order, with the display label of each model.
MODEL_REGISTRY = [
    ("aqi_ridge_model", "Ridge Regression"),
    ("aqi_rf_model", "Random Forest"),
    ("aqi_gbt_model", "Gradient Boosting"),
    ("aqi_mlp_model", "MLP Network"),
]
SCALER_REGISTRY_NAME = "aqi_scaler"

# Promotion gate limits (inclusive).
PROMOTION_MAX_RMSE = 35.0
PROMOTION_MIN_R2 = 0.0

# Defaults for unreadable metrics.
MISSING_ERROR = 999999.0
MISSING_R2 = -999999.0

# Fit diagnosis: overfit ratio limit and weight of the gap in the selection score.
OVERFIT_RATIO = 1.8
GAP_PENALTY = 0.25

# What-if overrides: allowed pollutants and their upper clamp.
SCENARIO_LIMITS = {
    "co": 5000.0,
    "no2": 250.0,
    "o3": 350.0,
    "pm2_5": 500.0,
    "pm10": 500.0,
    "nh3": 100.0,
}

# Ridge penalties searched by leave-one-out error.
RIDGE_ALPHAS = [0.05, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0]

# Registry retention after publishing.
KEEP_VERSIONS = 3
