"""Synthetic load curves: a learned daily profile with noise, scaled by the consumption of a sampled day.

Each synthetic day is a row with its own random bits in the `draw` column, so days are
generated independently across the cluster and curves are reproducible between runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hearthwatt.domain import DEFAULT_SEED, SLOTS_PER_DAY
from hearthwatt.functions import calendar, draws, times
from hearthwatt.functions.sql import (
    aliased_exprs,
    literal,
    aliased_columns,
    explode_with_index,
    with_columns,
)
from hearthwatt.functions.sums import array_sum
from hearthwatt.functions.values import label_name
from hearthwatt.operators.joins import MAX_BROADCAST_ROWS, Lookup, get_distinct_keys
from hearthwatt.operators.ranking import with_global_row_number
from hearthwatt.session import collect_aggregates, run_concurrently, get_task_count

STRATUM = ("customer_type", "is_weekend")

# Generator parameters, in order: noise as a fraction of the learned standard deviation, fallback standard
# deviation (as a fraction of the share) when none was learned, daily consumption for customer types
# with no observed days, tolerance for treating a value as 0, and days sampled per stratum for validation.
NOISE_SCALE = 0.25
ASSUMED_SPREAD = 0.05
DEFAULT_DAILY_KWH = 10.0
NEGLIGIBLE = 1e-8
CHECK_SAMPLES = 30

IS_VALID_REQUEST = (
    "customer_type IS NOT NULL AND start_date IS NOT NULL AND coalesce(n_days, 0) >= 1"
)

# Long requests are split into chunks of this many days and distributed across tasks.
_DAYS_PER_PIECE = 512

# A request row is only a few bytes however many days it covers, so size partitions by output days, not input size.
_DAYS_PER_TASK = 50_000

_BOTH_FLAGS = "explode(array(false, true))"


def request_days(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per date. Requests differing only in `curve_id` get the same draws."""
    valid_requests = requests.filter(IS_VALID_REQUEST)
    (n_days,) = collect_aggregates(valid_requests, "coalesce(sum(n_days), 0)")
    n_partitions = max(get_task_count(requests), math.ceil(n_days / _DAYS_PER_TASK))
    chunk_offsets = f"explode(sequence(0, n_days - 1, {_DAYS_PER_PIECE}))"
    chunks = with_columns(valid_requests, piece=chunk_offsets).repartition(
        n_partitions, "curve_id", "piece"
    )
    days = with_columns(
        chunks,
        day_no=f"explode(sequence(piece, least(piece + {_DAYS_PER_PIECE}, n_days) - 1))",
    )
    date = "date_add(start_date, day_no)"
    seed = f"coalesce(random_state, {DEFAULT_SEED})"
    draw = draws.random_bits(
        "curve", seed, "customer_type", "start_date", "n_days", "day_no"
    )
    day_exprs = aliased_exprs(
        date=date, is_weekend=calendar.is_weekend(date), draw=draw
    )
    return days.selectExpr("curve_id", "customer_type", *day_exprs)


def _fill_missing_day_type(strata: DataFrame) -> DataFrame:
    """Fill a customer type's missing weekday or weekend row from the other one. Filled rows have `is_exact` false."""
    observed = with_columns(
        strata,
        seen_flag="is_weekend",
        n_flags="count(*) OVER (PARTITION BY customer_type)",
    )
    candidates = with_columns(
        with_columns(observed, is_weekend=_BOTH_FLAGS),
        is_exact="is_weekend = seen_flag",
    )
    return candidates.filter("is_exact OR n_flags = 1").drop("seen_flag", "n_flags")


class DayShapeResolver:
    """Resolves a complete, normalised load profile per customer type and weekend flag from `profile_templates`.

    A missing weekday or weekend template falls back to the type's other template ('pooled'). If the result
    has missing slots or sums to zero, a flat profile without noise is used ('uniform').
    """

    def __init__(self, templates: DataFrame):
        stratum_aggregates = aliased_columns(
            slots="sort_array(collect_list(struct(slot, mean_share, std_share)))",
            has_spread=f"max(abs(std_share)) > {literal(NEGLIGIBLE)}",
        )
        grouped_templates = (
            templates.repartition("customer_type")
            .groupBy(*STRATUM)
            .agg(*stratum_aggregates)
        )
        strata = with_columns(
            _fill_missing_day_type(grouped_templates),
            total=array_sum("slots.mean_share"),
        )
        shapes = strata.filter(
            f"size(slots) = {SLOTS_PER_DAY} AND abs(total) > {literal(NEGLIGIBLE)}"
        ).selectExpr(
            *STRATUM,
            "transform(slots, slot -> slot.mean_share / total) AS base_shares",
            f"transform(slots, slot -> IF(has_spread, slot.std_share, slot.mean_share * {ASSUMED_SPREAD}D)) AS stds",
            "IF(is_exact, 'exact', 'pooled') AS origin",
        )
        self._shapes = Lookup(
            shapes, STRATUM, max_broadcast_rows=MAX_BROADCAST_ROWS // SLOTS_PER_DAY
        )

    def attach(self, days: DataFrame) -> DataFrame:
        """Add the `base_shares` and `stds` arrays and their `origin`."""
        return with_columns(
            self._shapes.join(days, "left"),
            base_shares=f"coalesce(base_shares, array_repeat(1 / {SLOTS_PER_DAY}, {SLOTS_PER_DAY}))",
            stds=f"coalesce(stds, array_repeat(0D, {SLOTS_PER_DAY}))",
            origin="coalesce(origin, 'uniform')",
        )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Return the profiles for each `customer_type` in `requests`, with one row per weekend flag and slot."""
        shapes = self.attach(
            with_columns(
                get_distinct_keys(requests, ["customer_type"]), is_weekend=_BOTH_FLAGS
            )
        )
        slots = shapes.selectExpr(
            "*", explode_with_index("base_shares", "slot", "share")
        )
        return slots.selectExpr(
            *STRATUM, "slot", "share", "stds[slot] AS std", "origin"
        )

    def perturb(self, days: DataFrame) -> DataFrame:
        """Add `base_shares` and `shares`: the base profile plus Gaussian noise, clipped at 0 and normalised to sum to 1."""
        noise = f"{draws.standard_normal('xxhash64(draw, slot)')} * stds[slot] * {literal(NOISE_SCALE)}"
        noisy_shares = (
            f"transform(base_shares, (share, slot) -> greatest(share + {noise}, 0))"
        )
        noisy_days = with_columns(self.attach(days), _noisy=noisy_shares)
        is_perturbed = f"origin != 'uniform' AND _total > {literal(NEGLIGIBLE)}"
        return with_columns(
            with_columns(noisy_days, _total=array_sum("_noisy")),
            shares=f"IF({is_perturbed}, transform(_noisy, share -> share / _total), base_shares)",
        ).drop("_noisy", "_total", "stds", "origin")


class DayEnergySampler:
    """Samples daily consumption uniformly with replacement from the `energy_pool`.

    Each stratum (customer type and weekend flag) occupies a contiguous range of row numbers. Sampling
    picks a row number in that range and uses it as the join key, so no task has to hold a whole stratum.
    """

    def __init__(self, pool: DataFrame):
        typed_days = pool.filter("customer_type IS NOT NULL").select(
            *STRATUM, "id", "date", "daily_kwh"
        )
        numbered = with_global_row_number(typed_days, [*STRATUM, "id", "date"], "_pick")
        strata = numbered.groupBy(*STRATUM).agg(
            *aliased_columns(_first="min(_pick)", n_candidates="count(*)"),
            *aliased_columns(
                pool_mean="avg(daily_kwh)", pool_std="stddev_pop(daily_kwh)"
            ),
        )
        self._strata = Lookup(_fill_missing_day_type(strata), STRATUM)
        self._energies = Lookup(numbered.select("_pick", "daily_kwh"), ["_pick"])

    def observed_strata(self) -> DataFrame:
        """Return the strata present in the pool, with their row counts as `n_days`."""
        return self._strata.table.filter("is_exact").selectExpr(
            *STRATUM, "n_candidates AS n_days"
        )

    def sample(self, days: DataFrame) -> DataFrame:
        """Add a sampled `daily_kwh`, along with the size, mean and standard deviation of its source stratum."""
        sample_index = f"_first + floor({draws.uniform('draw')} * n_candidates)"
        # Days without candidates get random join keys that match nothing, to avoid skew on a null key.
        keyed_days = with_columns(
            self._strata.join(days, "left"),
            _pick=f"coalesce({sample_index}, -shiftrightunsigned(draw, 1))",
        )
        defaults = {
            "daily_kwh": DEFAULT_DAILY_KWH,
            "n_candidates": 0,
            "pool_mean": DEFAULT_DAILY_KWH,
            "pool_std": 0.0,
        }
        sampled = self._energies.narrowed_to(keyed_days).join(keyed_days, "left")
        return sampled.drop("_pick", "_first", "is_exact").fillna(defaults)


class CurveGenerator:
    """Generates synthetic load curves. The templates and energy pool are prepared once and reused across requests."""

    def __init__(self, templates: DataFrame, pool: DataFrame):
        factories = {
            "shapes": lambda: DayShapeResolver(templates),
            "energies": lambda: DayEnergySampler(pool),
        }
        self.shapes, self.energies = run_concurrently(
            pool.sparkSession, factories
        ).values()

    def generate(self, days: DataFrame) -> DataFrame:
        """Add `daily_kwh` and `shares` to rows with `customer_type`, `is_weekend` and `draw`."""
        return self.shapes.perturb(self.energies.sample(days))

    def _slots(self, days: DataFrame) -> DataFrame:
        slots = self.generate(days).selectExpr(
            "*", explode_with_index("shares", "slot", "share")
        )
        return with_columns(
            slots, step_kwh="share * daily_kwh", base_share="base_shares[slot]"
        )

    def curves(self, requests: DataFrame) -> DataFrame:
        """Generate 48 rows per requested day, even on DST transition days. Invalid requests are skipped."""
        local_ts = f"{times.slot_start('date', 'slot')} AS local_ts"
        slots = self._slots(request_days(requests))
        return slots.selectExpr(
            "curve_id", "date", "slot", local_ts, *STRATUM, "step_kwh"
        )

    def fleet_load(self, requests: DataFrame) -> DataFrame:
        """Compute the total load of all requested curves per date and slot, and the expected load without randomness."""
        load_aggregates = aliased_columns(
            n_curves="count(*)",
            expected_kwh="sum(base_share * pool_mean)",
            total_kwh="sum(step_kwh)",
        )
        return (
            self._slots(request_days(requests))
            .groupBy("date", "slot")
            .agg(*load_aggregates)
        )

    def metrics(
        self, seed: int = DEFAULT_SEED, n_samples: int = CHECK_SAMPLES
    ) -> DataFrame:
        """Compare up to `n_samples` generated days with the pool and the template for each observed stratum."""
        sample_ids = f"explode(sequence(1, least(n_days, {n_samples})))"
        samples = with_columns(self.energies.observed_strata(), sample=sample_ids)
        days = samples.selectExpr(
            *STRATUM,
            *aliased_exprs(draw=draws.random_bits("check", seed, *STRATUM, "sample")),
        )
        # Every slot aggregates the same days, so these statistics are identical across a stratum's 48 slots.
        energy_stats = {
            "n_samples": "int(count(*))",
            "daily_mean_real": "max(pool_mean)",
            "daily_std_real": "max(pool_std)",
            "daily_mean_synth": "avg(daily_kwh)",
            "daily_std_synth": "stddev_pop(daily_kwh)",
        }
        slots = (
            self._slots(days)
            .groupBy(*STRATUM, "slot")
            .agg(*aliased_columns(miss="avg(share - base_share)", **energy_stats))
        )
        return slots.groupBy(*STRATUM).agg(
            *aliased_columns(
                customer_type_name=label_name("customer_type"),
                **{name: f"max({name})" for name in energy_stats},
                profile_rmse="sqrt(avg(miss * miss))",
            )
        )


def daily_energy(curves: DataFrame) -> DataFrame:
    """Compute daily consumption for each curve."""
    return curves.groupBy("curve_id", "date").agg(
        *aliased_columns(daily_kwh="sum(step_kwh)")
    )


def mean_profile(curves: DataFrame) -> DataFrame:
    """Compute the mean consumption per slot for each curve."""
    slot_aggregates = aliased_columns(n_days="int(count(*))", step_kwh="avg(step_kwh)")
    return curves.groupBy("curve_id", "slot", "customer_type").agg(*slot_aggregates)
