"""End-to-end classifier training without leakage from the calibration or test splits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import sigmoid
from ebbwatch.functions.features import numeric_features
from ebbwatch.functions.labels import DEFAULT_HORIZON, HORIZONS, label_name
from ebbwatch.models.boosting import Booster, Boosting, cross_validate, fit_booster
from ebbwatch.models.calibration import PlattCurve, fit_platt
from ebbwatch.models.classifier import ChurnClassifier
from ebbwatch.models.cleaner import Cleaner
from ebbwatch.models.linear import fit_logistic
from ebbwatch.models.store import classifier_store, new_version
from ebbwatch.operators.cleaning import with_labels
from ebbwatch.operators.metrics import (
    compute_discrimination_metrics,
    unpivot_model_scores,
    select_scores,
)
from ebbwatch.operators.ordering import ensure_min_partitions
from ebbwatch.operators.sampling import SEED, with_split
from ebbwatch.session import run_concurrently
from ebbwatch.sources.sinks import log_run
from ebbwatch.workspace import checkpointed

LABEL_COLUMNS = ("duration_days", "event_observed", *map(label_name, HORIZONS))


@dataclass(frozen=True)
class TrainingSet:
    """A labelled, split and cleaned snapshot. The cleaner is fitted on the train split only."""

    rows: DataFrame
    features: Sequence[str]
    horizon: int
    cleaner: Cleaner

    @classmethod
    def build(
        cls,
        snapshot: DataFrame,
        horizon: int = DEFAULT_HORIZON,
        seed: int = SEED,
        materialise: Callable[[DataFrame], DataFrame] = checkpointed,
    ) -> TrainingSet:
        """Build a training set from a raw snapshot, stratifying the split by the horizon's label.

        ``materialise`` computes the result once, because training makes many passes over it.
        """
        split_df = with_split(
            with_labels(snapshot), label_name(horizon), "customerid", seed
        )
        cleaner = Cleaner.fit(split_df.filter(F.col("split") == "train"))
        cleaned_df = cleaner.transform(ensure_min_partitions(split_df))
        features = numeric_features(cleaned_df)
        prepared_df = cleaned_df.select(
            "customerid", "churndep", *LABEL_COLUMNS, "split", *features
        )
        return cls(materialise(prepared_df), features, horizon, cleaner)

    @property
    def label(self) -> str:
        """The name of the target label column."""
        return label_name(self.horizon)

    def part(self, split: str) -> DataFrame:
        """Return the rows of the train, calibration or test split."""
        return self.rows.filter(F.col("split") == split)


@dataclass(frozen=True)
class CalibratedBooster:
    """A booster fitted on the train split, with Platt scaling fitted on the calibration split."""

    booster: Booster
    calibration: PlattCurve

    @classmethod
    def fit(cls, training_set: TrainingSet, boosting: Boosting) -> CalibratedBooster:
        """Fit the booster, then calibrate it."""
        booster = fit_booster(
            training_set.part("train"),
            training_set.features,
            training_set.label,
            "customerid",
            boosting,
        )
        return cls.calibrate(
            booster, training_set.part("calibration"), training_set.label
        )

    @classmethod
    def calibrate(
        cls, booster: Booster, holdout_df: DataFrame, label: str
    ) -> CalibratedBooster:
        """Fit Platt scaling on rows held out from the booster's training data."""
        scores = checkpointed(
            select_scores(booster.with_raw_score(holdout_df), [], "raw_score", label)
        )
        return cls(booster, fit_platt(scores))

    def with_scores(self, cleaned_df: DataFrame) -> DataFrame:
        """Add or replace ``raw_score`` and the calibrated ``churn_score``."""
        scored_df = self.booster.with_raw_score(cleaned_df)
        return scored_df.withColumn(
            "churn_score", self.calibration.apply(F.col("raw_score"))
        )


@dataclass(frozen=True)
class TrainingRun:
    """Training outputs: the fitted booster, the saved classifier, scores for all rows and metrics."""

    fitted: CalibratedBooster
    classifier: ChurnClassifier
    scores: DataFrame
    metrics: dict[str, float | None]


def train_classifier(
    training_set: TrainingSet,
    boosting: Boosting,
    output_dir: str,
    folds: int = 5,
    version: int | None = None,
) -> TrainingRun:
    """Fit, calibrate, cross-validate, save and log a new version of the classifier and its baseline.

    Cross-validation uses the train split only and is skipped if ``folds`` is 0.
    """
    spark = training_set.rows.sparkSession
    train_df = training_set.part("train")
    features = training_set.features
    label = training_set.label

    def run_cross_validation() -> dict[str, float | None]:
        if not folds:
            return {}
        result = cross_validate(train_df, label, "customerid", boosting, folds).first()
        return {"cv_auroc_mean": result.cv_mean, "cv_auroc_std": result.cv_std}

    model, baseline, cv_metrics = run_concurrently(
        spark,
        [
            lambda: CalibratedBooster.fit(training_set, boosting),
            lambda: fit_logistic(train_df, features, label),
            run_cross_validation,
        ],
    )
    store = classifier_store(spark, output_dir, training_set.horizon)
    version = version or new_version()
    ensemble = model.booster.save(spark, f"{store.folder}/raw/{version}")
    classifier = ChurnClassifier(version, ensemble, model.calibration, baseline)
    store.add(classifier.to_table(spark), training_set.cleaner)

    baseline_score = sigmoid(baseline.predict(training_set.rows)).alias(
        "baseline_score"
    )
    scores = checkpointed(
        model.with_scores(training_set.rows).select(
            "customerid", label, "split", "raw_score", "churn_score", baseline_score
        )
    )
    metrics = (
        _compute_split_metrics(scores, label)
        | cv_metrics
        | {"n_fitted": model.booster.n_fitted}
    )
    parameters = {
        "version": version,
        "horizon": training_set.horizon,
        "n_features": len(features),
        **asdict(boosting),
    }
    log_run(
        spark, output_dir, f"classifier_{training_set.horizon}d", parameters, metrics
    )
    return TrainingRun(model, classifier, scores, metrics)


def _compute_split_metrics(scores: DataFrame, label: str) -> dict[str, float | None]:
    score_columns = ["raw_score", "churn_score", "baseline_score"]
    metrics_df = compute_discrimination_metrics(
        unpivot_model_scores(scores, ["split"], score_columns, label),
        ["split", "model"],
    )
    metrics_by_key = {
        (row.split, row.model): row.asDict() for row in metrics_df.collect()
    }

    def get_metric(split: str, model: str, metric: str) -> float | None:
        return metrics_by_key.get((split, model), {}).get(metric)

    return {
        "n_train": get_metric("train", "raw_score", "n"),
        "n_calibration": get_metric("calibration", "raw_score", "n"),
        "positive_rate": get_metric("train", "raw_score", "churn_rate"),
        "train_auroc": get_metric("train", "raw_score", "auroc"),
        "test_auroc": get_metric("test", "churn_score", "auroc"),
        "test_brier": get_metric("test", "churn_score", "brier"),
        "baseline_test_auroc": get_metric("test", "baseline_score", "auroc"),
    }


def score_with_saved_model(
    df: DataFrame,
    output_dir: str,
    horizon: int = DEFAULT_HORIZON,
    version: int | None = None,
) -> DataFrame:
    """Add ``classifier_version`` and a saved model's raw, calibrated and baseline scores to raw rows.

    Defaults to the latest version. That version's cleaner is applied for scoring only,
    so the output keeps the original feature values.
    """
    model_row, cleaner = classifier_store(df.sparkSession, output_dir, horizon).load(
        version
    )
    classifier = ChurnClassifier.from_row(model_row)
    input_df = df.drop("raw_score", "churn_score", "baseline_score").withColumn(
        "_raw", F.struct("*")
    )
    cleaned_df = cleaner.transform(input_df) if cleaner else input_df
    return classifier.with_scores(cleaned_df).select(
        "_raw.*",
        F.lit(classifier.version).cast("long").alias("classifier_version"),
        "raw_score",
        "churn_score",
        sigmoid(classifier.baseline.predict(cleaned_df)).alias("baseline_score"),
    )
