"""Jobs that identify at-risk customers for retention agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.calendar import is_reference
from ebbwatch.operators.customers import (
    WATCH_LIST_SIZE,
    band_outcomes,
    population_percentiles,
    watch_list,
)
from ebbwatch.plans.inputs import LABEL, read_cohorts


def top_risk_customers(
    spark: SparkSession, data_dir: str, *, limit: int = WATCH_LIST_SIZE
) -> DataFrame:
    """List the reference cohort's highest-risk customers with their risk signals."""
    return watch_list(read_cohorts(spark, data_dir).filter(is_reference()), limit)


def customer_population_percentiles(
    spark: SparkSession, data_dir: str, *, limit: int = WATCH_LIST_SIZE
) -> DataFrame:
    """Compute the highest-risk customers' percentile ranks per feature within the reference cohort."""
    return population_percentiles(
        read_cohorts(spark, data_dir).filter(is_reference()), limit
    )


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high, medium and low risk customers per cohort, with the observed churn in each band."""
    return band_outcomes(read_cohorts(spark, data_dir), LABEL)
