"""Impute and encode a raw snapshot as numeric features, reusing the fitted statistics for later cohorts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import finite_or_null
from ebbwatch.functions.features import (
    derivable_features,
    feature,
    numeric_features,
    select_features,
)
from ebbwatch.operators.cleaning import with_numeric_text
from ebbwatch.operators.encoding import build_codebook, encode
from ebbwatch.operators.joins import local_table, materialise_summary
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.operators.quantiles import feature_medians
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import write_table
from ebbwatch.workspace import checkpointed


def _compute_medians(df: DataFrame, feature_names: Sequence[str]) -> dict[str, float]:
    medians = feature_medians(df, feature_names)
    return {name: medians.get(name, 0.0) for name in feature_names}


def _impute_medians(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    columns = set(df.columns)
    imputed_cols = {
        name: F.coalesce(finite_or_null(feature(name, columns)), F.lit(median))
        for name, median in medians.items()
    }
    # Whole-stage code generation would impute all columns in one method, too large for the JIT compiler.
    # Wrapping one column in a higher-order function makes Spark generate small methods for this projection.
    codegen_barrier = {
        name: F.transform(F.array(imputed_cols[name]), lambda value: value)[0]
        for name in list(imputed_cols)[:1]
    }
    return df.withColumns(imputed_cols | codegen_barrier)


@dataclass(frozen=True)
class Cleaner:
    """Median imputer and categorical encoder fitted on a training snapshot.

    Stored columns are imputed first, so that ratios are computed from non-null
    inputs; ratios that are still undefined are imputed with their own median.
    """

    stored_medians: dict[str, float]
    derived_medians: dict[str, float]
    codebook: DataFrame

    @classmethod
    def fit(cls, snapshot: DataFrame) -> Cleaner:
        """Fit the medians and codebook on ``snapshot``. Pass only training rows to avoid data leakage."""
        df = with_numeric_text(snapshot)
        stored_features = numeric_features(df)

        def fit_medians() -> tuple[dict[str, float], dict[str, float]]:
            # Exact medians take several passes, so checkpoint to select and parse the numeric columns only once.
            numeric_df = checkpointed(
                ensure_min_partitions(select_features(df, [], stored_features))
            )
            stored_medians = _compute_medians(numeric_df, stored_features)
            return stored_medians, _compute_medians(
                _impute_medians(numeric_df, stored_medians),
                derivable_features(stored_features),
            )

        (stored_medians, derived_medians), codebook = run_concurrently(
            df.sparkSession,
            [fit_medians, lambda: materialise_summary(build_codebook(df))],
        )
        return cls(stored_medians, derived_medians, codebook)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and encode ``df``; keys, labels and unencoded text pass through.

        Training columns missing from ``df`` are treated as all null.
        """
        missing_cols = {
            name: F.lit(None) for name in self.stored_medians if name not in df.columns
        }
        imputed_df = _impute_medians(
            with_numeric_text(df).withColumns(missing_cols), self.stored_medians
        )
        return encode(_impute_medians(imputed_df, self.derived_medians), self.codebook)

    def save(self, folder: str) -> None:
        """Write the medians and the codebook as two tables under ``folder``."""
        rows = [(name, False, value) for name, value in self.stored_medians.items()]
        rows += [(name, True, value) for name, value in self.derived_medians.items()]
        schema = "feature string, derived boolean, median double"
        medians_df = local_table(self.codebook.sparkSession, rows, schema)
        write_table(medians_df.coalesce(1), folder, "medians")
        write_table(self.codebook, folder, "codebook")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Cleaner:
        """Load a cleaner written by :meth:`save`."""
        rows = spark.read.parquet(f"{folder}/medians").collect()
        return cls(
            {row.feature: row.median for row in rows if not row.derived},
            {row.feature: row.median for row in rows if row.derived},
            spark.read.parquet(f"{folder}/codebook"),
        )
