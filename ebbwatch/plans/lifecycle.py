"""Jobs that train and deploy models, and retrain them when performance degrades."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.models.boosting import Boosting
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.models.retraining import Turn, replay
from ebbwatch.models.store import classifier_store, new_version
from ebbwatch.models.survival_fit import predict_with_saved_model, train_survival_model
from ebbwatch.models.training import (
    TrainingSet,
    score_with_saved_model,
    train_classifier,
)
from ebbwatch.operators.cleaning import with_numeric_text
from ebbwatch.operators.monitoring import SCORE, RetrainRules
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.plans.inputs import LABEL, read_cohorts
from ebbwatch.session import run_concurrently
from ebbwatch.sources.exports import load_snapshot
from ebbwatch.sources.sinks import log_run, read_stored, write_partitions, write_table
from ebbwatch.sources.tables import read_exports, read_subscribers, read_table
from ebbwatch.workspace import checkpointed, make_unique_path

_SERVED_SCHEMA = """
    score_id bigint, cohort int, churn_90d int, serving_version bigint, served_score double,
    retrain_triggered boolean, challenger_score double, promoted boolean
"""
_LOGGED_MEASURES = (
    "n",
    "mean_score",
    "score_psi",
    "auroc",
    "n_drifted_features",
    "retrain_triggered",
)


def _train_and_save_models(
    snapshot: DataFrame, folder: str, boosting: Boosting, version: int
) -> DataFrame:
    """Train and save a classifier and a survival model as one version; return their training-time predictions."""

    def fit_and_predict_churn() -> DataFrame:
        training_set = TrainingSet.build(snapshot, seed=boosting.seed)
        run = train_classifier(training_set, boosting, folder, folds=0, version=version)
        return run.scores.select("customerid", F.col(SCORE).alias("training_score"))

    def fit_and_predict_survival() -> DataFrame:
        run = train_survival_model(
            snapshot, folder, seed=boosting.seed, version=version
        )
        return run.rows.select(
            "customerid", run.model.median_days().alias("training_median")
        )

    scores, medians = run_concurrently(
        snapshot.sparkSession, [fit_and_predict_churn, fit_and_predict_survival]
    )
    return scores.join(medians, "customerid")


def _with_training_predictions(
    scored: DataFrame, training_predictions: DataFrame | None
) -> DataFrame:
    """Add subscribers' training-time predictions. Joining after scoring avoids shuffling their features."""
    if training_predictions is None:
        return scored.selectExpr(
            "*", "double(NULL) AS training_score", "double(NULL) AS training_median"
        )
    # The checkpoint keeps ``source`` as a join key, avoiding skew from line numbers shared by many files.
    keyed_predictions = checkpointed(
        training_predictions.withColumnRenamed("customerid", "row_id").withColumn(
            "source", F.lit("subscribers")
        )
    )
    return scored.filter("source != 'subscribers' OR row_id IS NOT NULL").join(
        keyed_predictions, ["source", "row_id"], "left"
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score the subscribers and newly landed export accounts with saved churn and survival models.

    ``model_dir`` is the output directory of an earlier training run. If it is given, training is skipped
    and ``version`` selects the models, defaulting to the latest. Otherwise a new version is trained, saved
    to the output directory and reloaded; ``training_score`` and ``training_median`` then hold the subscribers'
    predictions from before saving. Writes ``scored_accounts``, which also records the model versions used.
    """
    folder = output_dir or make_unique_path(spark, "saved-models")
    subscribers = read_subscribers(spark, data_dir)
    training_predictions = None
    if not model_dir:
        if version is not None:
            raise ValueError("A version can only be chosen from a model folder")
        model_dir, version = folder, new_version()
        training_predictions = _train_and_save_models(
            subscribers, folder, boosting, version
        )

    subscriber_rows = subscribers.selectExpr(
        "*", "'subscribers' AS source", "customerid AS row_id"
    )
    export_rows = load_snapshot(read_exports(spark, data_dir)).select(
        "*",
        F.concat(F.lit("export:"), "file_name").alias("source"),
        F.col("line_no")
        .cast(subscriber_rows.schema["row_id"].dataType)
        .alias("row_id"),
    )
    subscriber_rows, export_rows = (
        ensure_min_partitions(with_numeric_text(df).drop("customerid", "churndep"))
        for df in (subscriber_rows, export_rows)
    )
    accounts = subscriber_rows.unionByName(
        checkpointed(export_rows), allowMissingColumns=True
    )
    classified = score_with_saved_model(accounts, model_dir, version=version)
    scored = _with_training_predictions(
        predict_with_saved_model(classified, model_dir, version), training_predictions
    ).select(
        "source",
        "row_id",
        SCORE,
        "shape",
        "median_survival_days",
        "churn_prob_90d",
        "training_score",
        "training_median",
        "classifier_version",
        "survival_version",
    )
    return write_table(scored, folder, "scored_accounts").drop(
        "classifier_version", "survival_version"
    )


def _select_served_rows(cohort_result: Turn) -> DataFrame:
    df = cohort_result.served.withColumnRenamed(SCORE, "served_score")
    df = (
        cohort_result.challenger.fitted.with_scores(df)
        if cohort_result.challenger
        else df.withColumn(SCORE, F.lit(None))
    )
    return df.select(
        "score_id",
        "cohort",
        LABEL,
        F.lit(cohort_result.version).cast("long").alias("serving_version"),
        "served_score",
        F.lit(cohort_result.measures.retrain_triggered).alias("retrain_triggered"),
        F.col(SCORE).cast("double").alias("challenger_score"),
        F.lit(cohort_result.promoted).alias("promoted"),
    )


def retraining_loop_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
    rules: RetrainRules = RetrainRules(),
    look_ahead: int = 6,
) -> DataFrame:
    """Score and monitor each cohort, retrain on an alert and promote the challenger if it performs better.

    A challenger is trained on earlier cohorts, excluding the customers it is evaluated on. Writes and
    returns ``served_cohorts``. Every served model is saved as a version in ``models/churn_90d``, and each
    cohort's metrics and decisions are written to the run log. ``look_ahead`` affects only the run time.
    """
    folder = output_dir or make_unique_path(spark, "retraining-loop")
    deployed_model = ChurnClassifier.current(
        read_table(spark, data_dir, "classifier_models")
    )
    store = classifier_store(spark, folder, DEFAULT_HORIZON)
    for cohort_result in replay(
        read_cohorts(spark, data_dir),
        deployed_model,
        LABEL,
        store,
        boosting,
        rules,
        look_ahead,
    ):
        write_partitions(
            _select_served_rows(cohort_result), folder, "served_cohorts", ["cohort"]
        )
        parameters = {
            "cohort": cohort_result.cohort,
            "serving_version": cohort_result.version,
            **asdict(rules),
            **asdict(boosting),
        }
        decisions = {
            "challenger_auroc": cohort_result.challenger
            and cohort_result.challenger.auroc,
            "promoted": cohort_result.promoted,
        }
        metrics = {name: cohort_result.measures[name] for name in _LOGGED_MEASURES}
        log_run(spark, folder, "retraining_loop", parameters, metrics | decisions)
    return read_stored(spark, f"{folder}/served_cohorts", _SERVED_SCHEMA)
