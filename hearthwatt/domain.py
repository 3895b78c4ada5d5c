"""Units, label codes and feature lists shared across the library."""

# Time zone that defines local dates and half-hour slots.
LOCAL_ZONE = "Europe/Paris"
SLOTS_PER_DAY = 48

# A reading is the mean power over half an hour, so 2000 W corresponds to 1 kWh.
WATTS_PER_KWH = 2000.0

# Readings delayed by more than this many hours count as late-arriving.
LATE_AFTER_HOURS = 48

DEFAULT_SEED = 42

# Class labels: primary residence ("RP") and secondary residence ("RS").
PRIMARY = 0
SECONDARY = 1
LABEL_NAMES = {PRIMARY: "RP", SECONDARY: "RS"}

# Winter and summer months. All other months map to "mid".
WINTER_MONTHS = (12, 1, 2)
SUMMER_MONTHS = (6, 7, 8)
SEASONS = ("winter", "summer", "mid")

# Per-meter behavioural features, in the column order of the published tables.
METER_FEATURES = (
    "active_day_rate",
    "n_runs",
    "mean_run_len",
    "max_run_len",
    "mean_gap_len",
    "max_gap_len",
    "mean_daily_kwh",
    "p95_daily_kwh",
    "cv_daily_kwh",
    "active_rate_weekday",
    "active_rate_weekend",
    "mean_kwh_weekday",
    "mean_kwh_weekend",
    "winter_minus_summer",
    "seasonality_amp",
    "r_global",
    "r_mid",
    "r_summer",
    "r_winter",
)

# Features for the daily forecasting models: lags, rolling statistics, calendar features and cluster label.
FORECAST_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
    "is_weekend",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "cluster_label",
)

# Features that do not require segmentation, followed by the lag and rolling features and their lookback in days.
SERIES_FEATURES = tuple(name for name in FORECAST_FEATURES if name != "cluster_label")
HISTORY_FEATURES = tuple(
    name for name in FORECAST_FEATURES if name.startswith(("lag_", "rolling_"))
)
HISTORY_DAYS = 14
