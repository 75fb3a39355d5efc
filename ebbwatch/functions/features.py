"""Derived behavioural features, and helpers to select stored and derived features by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Keys, labels and logged scores are numeric but must not be used as model inputs.
_NON_FEATURE_COLUMNS = frozenset(
    {
        "customerid",
        "score_id",
        "cohort",
        "churn",
        "churndep",
        "days_to_churn",
        "duration_days",
        "event_observed",
        "raw_score",
        "baseline_score",
        "fold",
    }
)


@dataclass(frozen=True)
class DerivedFeature:
    """A feature computed from other columns. Missing ``optional`` columns default to 0."""

    formula: Callable[..., Column]
    needs: tuple[str, ...]
    optional: tuple[str, ...] = ()


def _smoothed_ratio(amount: Column, base: Column) -> Column:
    return F.try_divide(amount, base + 1)


def _per_call_rate(amount: Column, peak: Column, off_peak: Column) -> Column:
    return _smoothed_ratio(amount, peak + off_peak)


DERIVED_FEATURES = {
    "revenue_per_mou": DerivedFeature(_smoothed_ratio, ("revenue", "mou")),
    "drop_rate": DerivedFeature(
        _per_call_rate, (), ("dropvce", "peakvce", "offpeakvce")
    ),
    "custcare_rate": DerivedFeature(_smoothed_ratio, ("custcare", "months")),
    "eqp_age_ratio": DerivedFeature(
        lambda days, months: _smoothed_ratio(days, months * 30), ("eqpdays", "months")
    ),
    "mou_trend": DerivedFeature(_smoothed_ratio, ("changem", "mou")),
    "overage_rate": DerivedFeature(_smoothed_ratio, ("overage", "recchrge")),
    "retention_contact": DerivedFeature(lambda calls: calls > 0, ("retcalls",)),
    "retention_accept_rate": DerivedFeature(_smoothed_ratio, ("retaccpt", "retcalls")),
    "made_retention_call": DerivedFeature(lambda made_call: made_call, ("madecall",)),
    "outbound_ratio": DerivedFeature(_smoothed_ratio, ("outcalls", "incalls")),
    "unanswered_rate": DerivedFeature(
        _per_call_rate, ("unansvce",), ("peakvce", "offpeakvce")
    ),
    "revenue_declining": DerivedFeature(lambda change: change < 0, ("changer",)),
    "revenue_change_mag": DerivedFeature(F.abs, ("changer",)),
    "has_credit_adjustment": DerivedFeature(lambda count: count != 0, ("adj_credit",)),
}


def number(name: str) -> Column:
    """Cast a stored column to double, replacing NaN with null."""
    return F.expr(f"nanvl(double(`{name}`), null)")


def feature(name: str, columns: Collection[str], fill: float | None = None) -> Column:
    """Return the named feature as a double, from its stored column if present or else its formula.

    A missing input value or a zero divisor results in ``fill``.
    """
    if name in columns or name not in DERIVED_FEATURES:
        value = number(name)
    else:
        definition = DERIVED_FEATURES[name]
        optional_inputs = [
            number(c) if c in columns else F.lit(0.0) for c in definition.optional
        ]
        value = definition.formula(
            *map(number, definition.needs), *optional_inputs
        ).cast("double")
    return (value if fill is None else F.coalesce(value, F.lit(float(fill)))).alias(
        name
    )


def select_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    names: Iterable[str],
    fill: float | None = None,
) -> DataFrame:
    """Select ``keep_cols`` followed by the named features."""
    columns = set(df.columns)
    return df.select(*keep_cols, *(feature(name, columns, fill) for name in names))


def stacked(
    df: DataFrame,
    keep_cols: Sequence[str],
    value_cols: Sequence[str],
    name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into one row per input row and column, with the column's name and value.

    Unlike ``unpivot``, this lets Spark reuse a shuffle shared by two branches of a plan.
    """
    col_names = F.lit(list(value_cols)).cast("array<string>")
    exploded_df = df.select(
        *keep_cols, F.posexplode(F.array(*value_cols)).alias("_index", value_name)
    )
    return exploded_df.select(
        *keep_cols, col_names[F.col("_index")].alias(name), value_name
    )


def unpivot_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    names: Sequence[str],
    fill: float | None = None,
) -> DataFrame:
    """Unpivot the named features into ``(feature, value)`` rows so one aggregation covers them all.

    Missing values are replaced with ``fill``, or dropped if ``fill`` is None.
    """
    long_df = stacked(
        select_features(df, keep_cols, names, fill),
        keep_cols,
        names,
        "feature",
        "value",
    )
    return long_df.filter(F.col("value").isNotNull()) if fill is None else long_df


def available_features(names: Iterable[str], columns: Collection[str]) -> list[str]:
    """Return the ``names`` that are in ``columns`` or can be derived from them."""
    return [
        name
        for name in names
        if name in columns
        or (
            name in DERIVED_FEATURES
            and set(DERIVED_FEATURES[name].needs) <= set(columns)
        )
    ]


def require_columns(df: DataFrame, names: Sequence[str], purpose: str) -> None:
    """Fail fast if any of ``names`` is missing from ``df`` and cannot be derived."""
    missing_cols = sorted(set(names) - set(available_features(names, df.columns)))
    if missing_cols:
        raise ValueError(
            f"Columns needed for {purpose} are absent: {', '.join(missing_cols)}"
        )


def get_source_columns(names: Iterable[str]) -> set[str]:
    """Return the stored columns from which the named features are read or derived."""
    source_cols: set[str] = set()
    for name in names:
        definition = DERIVED_FEATURES.get(name)
        source_cols.update(
            definition.needs + definition.optional if definition else [name]
        )
    return source_cols


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric columns usable as model inputs, excluding keys, labels and scores."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in _NON_FEATURE_COLUMNS
        and not field.name.startswith("churn_")
    ]


def derivable_features(columns: Collection[str]) -> list[str]:
    """Return the features that can be derived from ``columns`` and are not already present."""
    return [
        name
        for name in available_features(DERIVED_FEATURES, columns)
        if name not in columns
    ]


def candidate_features(df: DataFrame) -> list[str]:
    """Return all possible model inputs: the numeric features and those derivable from them."""
    numeric_cols = numeric_features(df)
    return numeric_cols + derivable_features(numeric_cols)
