"""Churn risk bands used by retention agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_RISK = 0.20
MEDIUM_RISK = 0.12


def risk_band(score: Column) -> Column:
    """Map a calibrated churn probability to a risk band: High, Medium or Low."""
    return (
        F.when(score > HIGH_RISK, "High")
        .when(score > MEDIUM_RISK, "Medium")
        .otherwise("Low")
    )
