"""Queries for daily load shapes: normalized readings, profile templates and shape clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.models.segmentation import cluster_day_shapes
from hearthwatt.operators import profiles
from hearthwatt.operators.labels import get_customer_types
from hearthwatt.operators.readings import compute_day_totals
from hearthwatt.operators.slots import slot_days
from hearthwatt.plans.study import Study
from hearthwatt.queries import inputs
from hearthwatt.queries.consumption import DAILY_CONSUMPTION_SQL, VALID_READINGS_SQL
from hearthwatt.queries.labels import LOAD_LABELS_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.tables import overwrite_table


def reading_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each reading by its meter's daily consumption so that large and small households are comparable."""
    localized_df = inputs.localized(spark, data_dir)
    shares_df = profiles.reading_shares(
        localized_df,
        compute_day_totals(localized_df),
        get_customer_types(inputs.labels(spark, data_dir)),
    )
    return shares_df.select(
        "id",
        "date",
        "slot",
        "customer_type",
        "step_kwh",
        "daily_kwh",
        "share",
        "share_sq",
    )


READING_SHARES_SQL = f"""
SELECT id, date, slot, reference_label AS customer_type, watts / 2000 AS step_kwh,
    sum(watts) OVER (PARTITION BY id, date) / 2000 AS daily_kwh,
    step_kwh / daily_kwh AS share, share * share AS share_sq
FROM ({VALID_READINGS_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
QUALIFY daily_kwh > 0
"""


def profile_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of weekday and weekend load shapes per reference label."""
    return overwrite_table(
        inputs.create_study(spark, data_dir, keep_days=False).templates,
        make_unique_path(spark, "templates"),
    )


PROFILE_TEMPLATES_SQL = f"""
SELECT customer_type, isodow(date) >= 6 AS is_weekend, slot,
    coalesce(fsum(share), 0) AS share_sum, coalesce(fsum(share_sq), 0) AS share_sq_sum,
    coalesce(fsum(step_kwh), 0) AS step_sum, count(*) AS n_obs,
    share_sum / n_obs AS mean_share, step_sum / n_obs AS mean_step_kwh,
    sqrt(greatest(0, share_sq_sum / n_obs - mean_share * mean_share)) AS std_share,
    CASE customer_type WHEN 0 THEN 'RP' WHEN 1 THEN 'RS' ELSE 'Type' END AS type_name
FROM ({READING_SHARES_SQL})
WHERE customer_type IS NOT NULL
GROUP BY customer_type, is_weekend, slot
"""


def segment_profile_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profile templates by learned segment instead of reference label, to include unlabelled meters."""
    study = Study(
        inputs.localized(spark, data_dir), days_folder=make_unique_path(spark, "days")
    )
    return profiles.profile_templates(study.slot_days, study.segments, "cluster_label")


def meter_shape_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each meter's daily load shape to the nearer of the primary and secondary residence templates."""
    return profiles.meter_shape_match(
        slot_days(inputs.localized(spark, data_dir)), inputs.labels(spark, data_dir)
    )


METER_SHAPE_MATCH_SQL = f"""
WITH own AS (
    SELECT id, isodow(date) >= 6 AS is_weekend, slot, avg(coalesce(share, 0)) AS own_share
    FROM ({READING_SHARES_SQL})
    GROUP BY ALL
)
SELECT id, count(DISTINCT (is_weekend, slot))::INT AS n_cells,
    sqrt(avg((own_share - mean_share) ** 2) FILTER (customer_type = 0)) AS rmse_rp,
    sqrt(avg((own_share - mean_share) ** 2) FILTER (customer_type = 1)) AS rmse_rs,
    CASE least(rmse_rp, rmse_rs) WHEN rmse_rp THEN 'RP' WHEN rmse_rs THEN 'RS' END AS nearest_name
FROM own LEFT JOIN ({PROFILE_TEMPLATES_SQL}) USING (is_weekend, slot)
GROUP BY id
"""


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete meter-day to one of eight load shape clusters and write the centroids to a table."""
    assignments_df, centroids_df = cluster_day_shapes(
        profiles.compute_day_shapes(inputs.localized(spark, data_dir))
    )
    overwrite_table(centroids_df, make_unique_path(spark, "typical-shapes"))
    return assignments_df


def energy_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observed daily consumption, with residence type and weekend flag, as a sampling pool for synthetic days."""
    pool_df = profiles.energy_pool(
        inputs.daily(spark, data_dir), inputs.labels(spark, data_dir)
    )
    return overwrite_table(pool_df, make_unique_path(spark, "energy-pool"))


ENERGY_POOL_SQL = f"""
SELECT id, date, daily_kwh, reference_label AS customer_type, isodow(date) >= 6 AS is_weekend,
    reference_label_name AS customer_type_name
FROM ({DAILY_CONSUMPTION_SQL}) LEFT JOIN ({LOAD_LABELS_SQL}) USING (id)
"""
