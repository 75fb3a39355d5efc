"""Parsing, labelling and clipping the columns of a raw snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import clip, parse_number
from ebbwatch.functions.features import unpivot_features, number, require_columns
from ebbwatch.functions.labels import churn_flag, time_to_event_labels
from ebbwatch.operators.quantiles import percentile_by_feature

# Numeric columns that a source may deliver as strings.
NUMERIC_TEXT_COLUMNS = (
    "revenue",
    "mou",
    "recchrge",
    "overage",
    "roam",
    "hnd_price",
    "eqpdays",
    "age1",
    "age2",
    "lor",
    "income",
)


def with_numeric_text(df: DataFrame) -> DataFrame:
    """Parse numeric columns stored as strings; unparseable values become null."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: parse_number(F.col(name))
            for name in NUMERIC_TEXT_COLUMNS
            if name in string_columns
        }
    )


def with_churn_flag(snapshot: DataFrame) -> DataFrame:
    """Encode the billing churn flag as 0 or 1; raise an error if the column is missing."""
    require_columns(snapshot, ["churndep"], "the churn target")
    return snapshot.withColumn("churndep", churn_flag())


def with_labels(snapshot: DataFrame) -> DataFrame:
    """Encode the churn flag and add the censored duration and the horizon labels."""
    require_columns(snapshot, ["days_to_churn"], "the horizon labels")
    return with_churn_flag(snapshot).withColumns(time_to_event_labels())


def winsorize(
    df: DataFrame,
    bounds: Mapping[str, tuple[float, float]],
    capped_columns: Sequence[str],
    percentile: float = 99,
) -> DataFrame:
    """Clip columns to their fixed ``bounds`` and cap each of ``capped_columns`` at its exact percentile."""
    caps = percentile_by_feature(unpivot_features(df, [], capped_columns), percentile)
    return df.withColumns(
        {
            **{
                name: clip(number(name), low, high)
                for name, (low, high) in bounds.items()
            },
            **{
                name: clip(number(name), high=caps.get(name)) for name in capped_columns
            },
        }
    )
