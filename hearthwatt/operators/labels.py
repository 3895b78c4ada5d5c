"""Reference labels giving each meter's customer type.

A meter can have two labels. `reference_label` is supplied with the source data;
`cluster_label` is learned from consumption behaviour during segmentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthwatt.functions.sql import aliased_exprs, aliased_columns, with_columns
from hearthwatt.functions.values import label_name

LABEL_SCHEMA = (
    "id bigint, reference_label int, reference_cluster int, reference_label_name string"
)

# Reference customer type for reports: 'RP', 'RS', or 'other' for unknown or missing codes.
TYPE_NAME = label_name("reference_label", default="other")


def supplied_labels(raw_labels_df: DataFrame) -> DataFrame:
    """Deduplicate (`id`, `label`, `cluster`) rows to one per meter. Repeated rows are assumed to be identical."""
    label_expr = "min(label)"
    return raw_labels_df.groupBy("id").agg(
        *aliased_columns(
            reference_label=label_expr,
            reference_cluster="min(cluster)",
            reference_label_name=label_name(label_expr),
        )
    )


def with_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join `supplied_labels` output to a table of meters or meter-days. Unlabelled meters get nulls."""
    return df.join(labels_df, "id", "left")


def with_type_name(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add `type_name` to a table of meters or meter-days."""
    return with_labels(df, labels_df).selectExpr(
        *df.columns, *aliased_exprs(type_name=TYPE_NAME)
    )


def get_customer_types(labels_df: DataFrame) -> DataFrame:
    """Select `id` and the reference label as `customer_type`, the type that load curves are generated for."""
    return labels_df.selectExpr("id", "reference_label AS customer_type")


def label_balance(daily_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Count listed meters, meters with data, listed meters without data, and daily rows per customer type."""
    day_counts_df = daily_df.groupBy("id").agg(*aliased_columns(n_days="count(*)"))
    meters_df = day_counts_df.join(
        with_columns(labels_df, is_listed="true"), "id", "full"
    )
    return meters_df.groupBy(*aliased_columns(type_name=TYPE_NAME)).agg(
        *aliased_columns(
            n_listed="count(is_listed)",
            n_customers="count(n_days)",
            n_without_days="count_if(n_days IS NULL)",
            n_daily_rows="coalesce(sum(n_days), 0)",
        )
    )
