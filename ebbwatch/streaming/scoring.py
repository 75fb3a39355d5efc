"""Streaming churn scoring for incoming customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.risk import risk_band
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.sources.sinks import read_stored
from ebbwatch.sources.tables import read_stream, read_table
from ebbwatch.streaming.batches import TriggerConfig, run
from ebbwatch.workspace import make_unique_path


def stream_cohort_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming rows with the stored model, assign risk bands and append the results to ``scores``."""
    folder = output_dir or make_unique_path(spark, "stream-scoring")
    classifier = ChurnClassifier.current(
        read_table(spark, data_dir, "classifier_models")
    )
    cohorts_df = read_stream(spark, data_dir, "scored_cohorts", pace.files_per_batch)
    scored_df = classifier.with_scores(cohorts_df).select(
        "score_id",
        "customerid",
        "scored_at",
        F.col("churn_score").alias("new_score"),
        risk_band(F.col("churn_score")).alias("risk_band"),
    )
    run(
        scored_df.writeStream.format("parquet").option("path", f"{folder}/scores"),
        folder,
        pace,
    )
    return read_stored(spark, f"{folder}/scores", scored_df.schema)
