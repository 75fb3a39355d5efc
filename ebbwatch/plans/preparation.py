"""Jobs that clean, label, split, sample and shift data in preparation for modelling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.features import numeric_features, select_features
from ebbwatch.functions.labels import DEFAULT_HORIZON
from ebbwatch.models.cleaner import Cleaner
from ebbwatch.models.training import LABEL_COLUMNS, TrainingSet
from ebbwatch.operators.cleaning import winsorize, with_churn_flag, with_labels
from ebbwatch.operators.encoding import build_codebook
from ebbwatch.operators.exploration import label_rates
from ebbwatch.operators.oversampling import synthetic_minority_rows
from ebbwatch.operators.sampling import SEED, class_weights, sample_per_group, with_fold
from ebbwatch.operators.scenarios import Scenario, with_growing_severity
from ebbwatch.plans.inputs import LABEL, read_cohorts, read_labelled_subscribers
from ebbwatch.sources.sinks import write_report, write_table
from ebbwatch.sources.tables import read_subscribers
from ebbwatch.workspace import make_unique_path

# The inputs that batch scoring logs with every score.
MODEL_INPUTS = (
    "months",
    "revenue",
    "mou",
    "recchrge",
    "overage",
    "changem",
    "eqpdays",
    "custcare",
    "dropvce",
    "peakvce",
    "offpeakvce",
    "outcalls",
    "incalls",
    "retcalls",
    "uniqsubs",
    "income",
)


def category_codebook(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the encoding of every flag and category value, so later cohorts are encoded consistently.

    Writes the table ``codebook``.
    """
    folder = output_dir or make_unique_path(spark, "codebook")
    return write_table(
        build_codebook(read_subscribers(spark, data_dir)), folder, "codebook"
    )


def clean_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw snapshot into complete numeric features with a 0/1 churn flag.

    Parses numbers, imputes missing values with medians, encodes flags and categories,
    and derives the fourteen behaviour features.
    """
    snapshot = with_churn_flag(read_subscribers(spark, data_dir))
    cleaned = Cleaner.fit(snapshot).transform(snapshot)
    return cleaned.select("customerid", "churndep", *numeric_features(cleaned))


def winsorized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers to fixed bounds for minutes and revenue, and to the 99th percentile for the others."""
    fixed_bounds = {"mou": (0.0, 2000.0), "revenue": (0.0, 200.0)}
    capped_columns = ("eqpdays", "custcare", "overage", "months")
    winsorized = winsorize(
        read_subscribers(spark, data_dir), fixed_bounds, capped_columns
    )
    return winsorized.select("customerid", *fixed_bounds, *capped_columns)


def training_set_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    seed: int = SEED,
) -> DataFrame:
    """Label the subscribers and split them into train, calibration and test sets.

    The split is stratified by the label for ``horizon``. Writes ``training_set``
    (the cleaned features, partitioned by split), the cleaning statistics,
    and the report ``split_summary`` with each set's size and churn rate.
    """
    folder = output_dir or make_unique_path(spark, "training-set")
    write_training_set = partial(
        write_table, folder=folder, name="training_set", partition_by=["split"]
    )
    training_set = TrainingSet.build(
        read_subscribers(spark, data_dir), horizon, seed, write_training_set
    )
    training_set.cleaner.save(folder)
    write_report(
        label_rates(training_set.rows, [training_set.label], ["split"]),
        folder,
        "split_summary",
    )
    return training_set.rows.select("customerid", *LABEL_COLUMNS, "split")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the subscribers to cross-validation folds of equal size and churn rate."""
    labelled_df = read_labelled_subscribers(spark, data_dir).select("customerid", LABEL)
    return with_fold(labelled_df, LABEL, "customerid", folds, seed)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance of the two churn targets, and the class weights that offset it."""
    return class_weights(
        with_labels(read_subscribers(spark, data_dir)), ["churndep", LABEL]
    )


def minority_oversampling(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate synthetic minority rows to balance the classes, interpolating between neighbours (SMOTE)."""
    labelled_df = read_labelled_subscribers(spark, data_dir)
    return synthetic_minority_rows(
        labelled_df, MODEL_INPUTS, LABEL, "customerid", seed=seed
    )


def cohort_sample(
    spark: SparkSession, data_dir: str, *, size: int = 1_200, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible, uniform monitoring sample from each cohort."""
    sample = sample_per_group(
        read_cohorts(spark, data_dir), "cohort", "score_id", size, seed
    )
    return sample.selectExpr(
        "cohort",
        "draw_no",
        "group_size AS cohort_size",
        "score_id",
        "customerid",
        "churn_score",
    )


def scenario_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    first_shifted: int = 3,
    scenario: Scenario = Scenario(),
) -> DataFrame:
    """Simulate increasing drift in prices, usage, handset age and care calls in the later cohorts.

    Dependent ratio features are derived from the shifted values.
    """
    shifted = scenario.apply(
        with_growing_severity(read_cohorts(spark, data_dir), first_shifted)
    )
    features = (
        "revenue",
        "recchrge",
        "overage",
        "mou",
        "eqpdays",
        "custcare",
        "revenue_per_mou",
        "custcare_rate",
        "eqp_age_ratio",
        "overage_rate",
    )
    return select_features(shifted, ["score_id", "cohort", "severity"], features)
