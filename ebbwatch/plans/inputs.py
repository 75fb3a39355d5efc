"""Views of the input tables shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.labels import DEFAULT_HORIZON, label_name, time_to_event_labels
from ebbwatch.operators.metrics import unpivot_model_scores
from ebbwatch.sources.tables import read_subscribers, read_table

LABEL = label_name(DEFAULT_HORIZON)


def read_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch scoring log, ``scored_cohorts``."""
    return read_table(spark, folder, "scored_cohorts")


def read_labelled_scores(
    spark: SparkSession, folder: str, models: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``model``, ``score`` and ``label`` for the scored rows whose outcome is known."""
    return unpivot_model_scores(read_cohorts(spark, folder), keep, models, LABEL)


def read_labelled_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the subscriber snapshot and add the censored duration and horizon labels."""
    return read_subscribers(spark, folder).withColumns(time_to_event_labels())


def select_score_values(scored: DataFrame, *keys: str) -> DataFrame:
    """Select the calibrated score as the ``value`` column that distribution operators expect."""
    return scored.select("cohort", *keys, F.col("churn_score").alias("value"))
