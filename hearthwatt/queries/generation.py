"""Queries that generate synthetic load curves from a request table and evaluate their realism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.operators import synthesis
from hearthwatt.plans import realism, training
from hearthwatt.queries import inputs
from hearthwatt.queries.shapes import PROFILE_TEMPLATES_SQL
from hearthwatt.session import make_unique_path
from hearthwatt.sources.tables import read_input, overwrite_table


def _read_curve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "curve_requests")


def resolve_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve complete weekday and weekend profiles per requested customer type, with fallbacks for sparse data."""
    resolver = synthesis.DayShapeResolver(
        inputs.create_study(spark, data_dir, keep_days=False).templates
    )
    return resolver.resolve(_read_curve_requests(spark, data_dir))


RESOLVE_PROFILES_SQL = f"""
WITH templates AS ({PROFILE_TEMPLATES_SQL}),
wanted AS (
    SELECT *, unnest(range(48))::INT AS slot
    FROM (SELECT DISTINCT customer_type, unnest([false, true]) AS is_weekend FROM curve_requests)
    WHERE customer_type IS NOT NULL
),
pooled AS (SELECT customer_type, slot, avg(mean_share) AS share, avg(std_share) AS std FROM templates GROUP BY ALL),
chosen AS (
    SELECT customer_type, is_weekend, slot,
        count(mean_share) OVER (PARTITION BY customer_type, is_weekend) > 0 AS is_exact,
        if(is_exact, mean_share, pooled.share) AS raw_share, if(is_exact, std_share, pooled.std) AS raw_std
    FROM wanted LEFT JOIN templates USING (customer_type, is_weekend, slot) LEFT JOIN pooled USING (customer_type, slot)
),
judged AS (
    SELECT *, sum(raw_share) OVER shape AS total, max(abs(raw_std)) OVER shape > 1e-8 AS has_spread,
        count(raw_share) OVER shape = 48 AND abs(total) > 1e-8 AS is_usable
    FROM chosen
    WINDOW shape AS (PARTITION BY customer_type, is_weekend)
)
SELECT customer_type, is_weekend, slot, if(is_usable, raw_share / total, 1 / 48) AS share,
    CASE WHEN NOT is_usable THEN 0 WHEN has_spread THEN raw_std ELSE 0.05 * raw_share END AS std,
    CASE WHEN NOT is_usable THEN 'uniform' WHEN is_exact THEN 'exact' ELSE 'pooled' END AS origin
FROM judged
"""


def perturb_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add random noise to the learned load profile for each requested day."""
    resolver = synthesis.DayShapeResolver(
        inputs.create_study(spark, data_dir, keep_days=False).templates
    )
    perturbed_df = resolver.perturb(
        synthesis.request_days(_read_curve_requests(spark, data_dir))
    )
    return perturbed_df.select(
        "curve_id", "date", "customer_type", "is_weekend", "shares"
    )


def synthetic_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each requested day's consumption from observed days. This is also the synthetic curve's daily total."""
    sampler = synthesis.DayEnergySampler(
        inputs.create_study(spark, data_dir, keep_days=False).pool
    )
    sampled_df = sampler.sample(
        synthesis.request_days(_read_curve_requests(spark, data_dir))
    )
    return sampled_df.select(
        "curve_id", "date", "customer_type", "is_weekend", "n_candidates", "daily_kwh"
    )


def synthetic_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate half-hourly load curves for all valid requests from the published templates and energy pool."""
    generator = training.publish_generator_inputs(
        inputs.create_shape_study(spark, data_dir), inputs.create_results(spark)
    )
    return overwrite_table(
        generator.curves(_read_curve_requests(spark, data_dir)),
        make_unique_path(spark, "curves"),
    )


def synthetic_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily load profile of each synthetic curve."""
    return synthesis.mean_profile(
        inputs.create_shape_study(spark, data_dir).generator.curves(
            _read_curve_requests(spark, data_dir)
        )
    )


def synthetic_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all requested curves into a half-hourly load scenario, alongside the deterministic expected load."""
    return inputs.create_shape_study(spark, data_dir).generator.fleet_load(
        _read_curve_requests(spark, data_dir)
    )


def generator_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare synthetic and real days by customer and day type: consumption level, variability and profile error."""
    metrics_df = inputs.create_shape_study(spark, data_dir).generator.metrics()
    return overwrite_table(metrics_df, make_unique_path(spark, "generator-metrics"))


def synthetic_realism_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well, and by which features, a classifier separates synthetic days from held-out meters' days."""
    study = inputs.create_shape_study(spark, data_dir)
    return realism.detect_synthetic_days(
        realism.build_real_and_synthetic_days(study), study.seed
    )
