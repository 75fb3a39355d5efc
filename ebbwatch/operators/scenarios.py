"""What-if scenarios that shift prices, usage, handset age and customer care calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import clip
from ebbwatch.functions.features import number


@dataclass(frozen=True)
class Scenario:
    """Feature shifts at full severity; all are relative except ``custcare``, a count of added calls."""

    revenue: float = 0.25
    recchrge: float = 0.20
    overage: float = 0.30
    mou: float = -0.30
    eqpdays: float = 0.40
    custcare: float = 2.0

    def apply(self, df: DataFrame) -> DataFrame:
        """Shift features in proportion to each row's ``severity``; 0 is a no-op and nulls are preserved."""
        severity = F.col("severity")

        def scale_feature(name: str) -> Column:
            return number(name) * (1 + getattr(self, name) * severity)

        shifted_features = {
            "revenue": scale_feature("revenue"),
            "recchrge": scale_feature("recchrge"),
            "overage": scale_feature("overage"),
            "mou": clip(scale_feature("mou"), low=0.0),
            "eqpdays": clip(scale_feature("eqpdays"), low=0.0),
            "custcare": F.rint(number("custcare") + self.custcare * severity),
        }
        return df.withColumns(
            {
                name: F.when(severity > 0, value).otherwise(number(name))
                for name, value in shifted_features.items()
            }
        )


def with_growing_severity(scored_df: DataFrame, first_shifted_cohort: int) -> DataFrame:
    """Add ``severity``: 0 before ``first_shifted_cohort``, then rising linearly to 1 in the last cohort."""
    steps = F.col("cohort") - first_shifted_cohort + 1
    total_steps = scored_df.agg(F.greatest(F.max(steps), F.lit(1))).scalar()
    return scored_df.withColumn("severity", F.greatest(steps, F.lit(0)) / total_steps)
