"""The deployable classifier: boosted trees, their calibration and a logistic baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.models.calibration import PlattCurve
from ebbwatch.models.linear import LinearModel
from ebbwatch.models.trees import NODE_SCHEMA, TreeEnsemble
from ebbwatch.operators.joins import local_table

# Larger ensembles score several times faster in NumPy than as a single SQL expression.
_MAX_TREES_IN_SQL = 100

CLASSIFIER_SCHEMA = f"""
    model_version bigint,
    base_margin double,
    nodes array<struct<{NODE_SCHEMA}>>,
    platt_a double,
    platt_b double,
    intercept double,
    terms array<struct<feature:string, weight:double>>
"""


def get_latest_version(models: DataFrame) -> Row:
    """Return the model table row with the highest ``model_version``."""
    latest_row = models.orderBy(F.desc("model_version")).first()
    if latest_row is None:
        raise LookupError("The model table is empty")
    return latest_row


@dataclass(frozen=True)
class ChurnClassifier:
    """A versioned churn classifier, stored as one row of a model table."""

    version: int
    ensemble: TreeEnsemble
    calibration: PlattCurve
    baseline: LinearModel

    @classmethod
    def current(cls, models: DataFrame) -> ChurnClassifier:
        """Load the latest version from a model table."""
        return cls.from_row(get_latest_version(models))

    @classmethod
    def from_row(cls, row: Row) -> ChurnClassifier:
        """Deserialise a classifier from a model table row."""
        return cls(
            row.model_version,
            TreeEnsemble.from_nodes(row.base_margin, row.nodes),
            PlattCurve(row.platt_a, row.platt_b),
            LinearModel.from_row(row),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise this classifier to a single-row model table."""
        row = (
            self.version,
            self.ensemble.base_margin,
            self.ensemble.to_nodes(),
            self.calibration.slope,
            self.calibration.intercept,
            self.baseline.intercept,
            list(self.baseline.weights.items()),
        )
        return local_table(spark, [row], CLASSIFIER_SCHEMA)

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score`` and the calibrated ``churn_score`` to a batch or streaming DataFrame."""
        if len(self.ensemble.trees) <= _MAX_TREES_IN_SQL:
            margins_df = self.ensemble.with_margin(df)
        else:
            margins_df = df.withColumn("margin", self.ensemble.batched_margin(df))
        return (
            margins_df.withColumn("raw_score", sigmoid(F.col("margin")))
            .withColumn("churn_score", self.calibration.apply(F.col("raw_score")))
            .drop("margin")
        )
