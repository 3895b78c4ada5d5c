"""Consumption behaviour queries: occupancy, streaks, summary statistics, and weekly and seasonal patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.domain import METER_FEATURES
from hearthwatt.operators import activity, features
from hearthwatt.operators.labels import with_labels
from hearthwatt.queries import inputs
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL, SEASON_OF_DATE_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.tables import overwrite_table


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active days, using the 20th percentile of each meter's positive daily consumption as the threshold."""
    return inputs.load_flagged_days(spark, data_dir)


# Round so a day equal to the threshold stays active despite floating-point error in the interpolation.
ACTIVE_DAYS_SQL = f"""
SELECT *, quantile_cont(CASE WHEN daily_kwh > 0 THEN daily_kwh END, 0.2) OVER (PARTITION BY id) AS th_pdl,
    coalesce(round(daily_kwh - th_pdl, 9) >= 0, false) AS is_active_day
FROM ({DAILY_CONSUMPTION_SQL})
"""
STREAKS_SQL = f"""
SELECT id, th_pdl, is_active_day, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
    sum(daily_kwh) AS total_kwh, max(date) = max(last_date) AS is_open
FROM (
    SELECT *, max(date) OVER (PARTITION BY id) AS last_date,
        row_number() OVER (PARTITION BY id ORDER BY date)
            - row_number() OVER (PARTITION BY id, is_active_day ORDER BY date) AS streak
    FROM ({ACTIVE_DAYS_SQL})
)
GROUP BY id, th_pdl, is_active_day, streak
"""


def consumption_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's consumption level, variability and active-day rate."""
    return features.compute_consumption_stats(inputs.load_flagged_days(spark, data_dir))


CONSUMPTION_STATS_SQL = f"""
SELECT id, th_pdl, count(*) AS n_days, count(*) FILTER (is_active_day) AS n_active_days,
    n_active_days / n_days AS active_day_rate,
    avg(daily_kwh) AS mean_daily_kwh,
    quantile_cont(daily_kwh, 0.95) AS p95_daily_kwh,
    coalesce(stddev_samp(daily_kwh) / nullif(avg(daily_kwh), 0), 0) AS cv_daily_kwh
FROM ({ACTIVE_DAYS_SQL})
GROUP BY id, th_pdl
"""


def runs_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's active streak count and the mean and maximum lengths of active and inactive streaks."""
    return activity.compute_streak_stats(inputs.load_flagged_days(spark, data_dir))


RUNS_AND_GAPS_SQL = f"""
SELECT id, (count(*) FILTER (is_active_day))::DOUBLE AS n_runs,
    coalesce(avg(n_days) FILTER (is_active_day), 0) AS mean_run_len,
    coalesce(max(n_days) FILTER (is_active_day), 0)::DOUBLE AS max_run_len,
    coalesce(avg(n_days) FILTER (NOT is_active_day), 0) AS mean_gap_len,
    coalesce(max(n_days) FILTER (NOT is_active_day), 0)::DOUBLE AS max_gap_len
FROM ({STREAKS_SQL})
GROUP BY id
"""


def absence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inferred absence period with its dates, duration and residual consumption."""
    return activity.find_absence_periods(inputs.load_flagged_days(spark, data_dir))


ABSENCE_PERIODS_SQL = f"""
SELECT id, start_date, end_date, n_days, end_date - start_date + 1 AS n_calendar_days, total_kwh, is_open
FROM ({STREAKS_SQL})
WHERE NOT is_active_day
"""


def week_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's active-day rate and mean consumption for weekdays and weekends."""
    return features.compute_weekly_pattern(inputs.load_flagged_days(spark, data_dir))


WEEK_PATTERN_SQL = f"""
SELECT id,
    coalesce(avg(is_active_day::INT) FILTER (isodow(date) < 6), 0) AS active_rate_weekday,
    coalesce(avg(is_active_day::INT) FILTER (isodow(date) >= 6), 0) AS active_rate_weekend,
    coalesce(avg(daily_kwh) FILTER (isodow(date) < 6), 0) AS mean_kwh_weekday,
    coalesce(avg(daily_kwh) FILTER (isodow(date) >= 6), 0) AS mean_kwh_weekend
FROM ({ACTIVE_DAYS_SQL})
GROUP BY id
"""


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean consumption per season, its ratio to the overall mean, and seasonal differences."""
    return features.compute_season_profile(inputs.daily(spark, data_dir))


SEASON_PROFILE_SQL = f"""
WITH own AS (
    SELECT id, avg(daily_kwh) + 1e-9 AS overall,
        avg(daily_kwh) FILTER (season = 'winter') AS own_winter,
        avg(daily_kwh) FILTER (season = 'summer') AS own_summer,
        avg(daily_kwh) FILTER (season = 'mid') AS own_mid
    FROM (SELECT *, {SEASON_OF_DATE_SQL} AS season FROM ({DAILY_CONSUMPTION_SQL}))
    GROUP BY id
)
SELECT id,
    CASE WHEN count(own_winter) OVER () = 0 THEN 0 ELSE own_winter END AS winter,
    CASE WHEN count(own_summer) OVER () = 0 THEN 0 ELSE own_summer END AS summer,
    CASE WHEN count(own_mid) OVER () = 0 THEN 0 ELSE own_mid END AS mid,
    1::DOUBLE AS r_global, winter / overall AS r_winter, summer / overall AS r_summer, mid / overall AS r_mid,
    greatest(r_winter, r_summer, r_mid) - least(r_winter, r_summer, r_mid) AS seasonality_amp,
    r_winter - r_summer AS winter_minus_summer
FROM own
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the training feature table, with 19 behavioural features per meter."""
    return overwrite_table(
        features.customer_features(inputs.daily(spark, data_dir)),
        make_unique_path(spark, "features"),
    )


CUSTOMER_FEATURES_SQL = f"""
SELECT id, n_days, n_active_days, {", ".join(f"if(isfinite({name}), {name}, 0) AS {name}" for name in METER_FEATURES)}
FROM ({CONSUMPTION_STATS_SQL})
JOIN ({RUNS_AND_GAPS_SQL}) USING (id)
JOIN ({WEEK_PATTERN_SQL}) USING (id)
JOIN ({SEASON_PROFILE_SQL}) USING (id)
"""


def second_home_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters as second-home candidates using a heuristic, and join the reference label."""
    ranking_df = with_labels(
        features.rank_second_home_candidates(inputs.daily(spark, data_dir)),
        inputs.labels(spark, data_dir),
    )
    return ranking_df.select(
        "id", "position", "n_days", "active_day_rate", "max_gap_len", "reference_label"
    )


SECOND_HOME_CANDIDATES_SQL = f"""
SELECT id, row_number() OVER (ORDER BY active_day_rate, max_gap_len DESC, id) AS position,
    n_days, active_day_rate, max_gap_len, reference_label
FROM ({CONSUMPTION_STATS_SQL}) JOIN ({RUNS_AND_GAPS_SQL}) USING (id) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
"""
