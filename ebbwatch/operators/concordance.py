"""Harrell's concordance index over all customer pairs, computed without materialising the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.labels import FOLLOW_UP_DAYS
from ebbwatch.operators.metrics import pair_wins


def concordance(
    predictions: DataFrame, keys: Sequence[str], follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the number of ``comparable_pairs`` and the concordant fraction per group.

    Expects integer ``duration_days`` up to ``follow_up_days``, ``event_observed``
    and a ``prediction`` that increases with expected survival time.

    Each row is assigned a level: its duration, minus one for an event. A pair is
    comparable when an event has a lower level than the other row, so the two
    levels have a unique most significant differing bit. Among rows that share
    the prefix above a bit, events with a 0 at that bit therefore precede all rows
    with a 1, and counting concordant pairs reduces to an AUROC computation.
    Levels are offset so that the many customers censored at the end of follow-up
    have only one set bit.
    """
    top_bit = follow_up_days.bit_length()
    level = (
        F.col("duration_days")
        - F.col("event_observed")
        + (1 << top_bit)
        - follow_up_days
    )
    bit_labels_df = (
        predictions.withColumn("level", level)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(top_bit))))
        .selectExpr(
            *keys,
            "event_observed",
            "bit",
            "shiftright(level, bit + 1) AS higher_bits",
            "shiftright(level, bit) & 1 AS label",
            "prediction AS score",
        )
        .filter("label = 1 OR event_observed = 1")
    )
    pair_count = F.sum(F.col("positives").cast("decimal(18,0)") * F.col("negatives"))
    return (
        pair_wins(bit_labels_df, [*keys, "bit", "higher_bits"])
        .groupBy(*keys)
        .agg(
            pair_count.try_cast("bigint").alias("comparable_pairs"),
            F.try_divide(F.sum("wins"), pair_count.cast("double")).alias("concordance"),
        )
    )
