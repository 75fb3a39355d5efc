"""Cleaning, labelling, splitting, sampling and oversampling."""

import math

import numpy as np
import pandas as pd
import pytest

from ebbwatch.functions.features import DERIVED_FEATURES
from ebbwatch.models.cleaner import Cleaner
from ebbwatch.operators.joins import local_table
from ebbwatch.operators.sampling import with_fold, with_split
from ebbwatch.plans import preparation
from ebbwatch.plans.preparation import MODEL_INPUTS
from tests.support import assert_same_rows, settings, write_tables


def test_clean_features_match_pandas_reference(spark, awkward, awkward_dir):
    raw = awkward["subscribers"].to_pandas().set_index("customerid").sort_index()
    actual = (
        preparation.clean_feature_table(spark, awkward_dir)
        .toPandas()
        .set_index("customerid")
        .sort_index()
    )
    numeric = raw.assign(
        hnd_price=pd.to_numeric(raw.hnd_price, errors="coerce")
    ).select_dtypes("number")
    numeric = numeric.drop(columns="days_to_churn").fillna(numeric.median()).fillna(0)
    ratio = (numeric.revenue / (numeric.mou + 1)).replace([np.inf, -np.inf], np.nan)

    assert np.isfinite(actual.to_numpy(float)).all()
    assert set(DERIVED_FEATURES) <= set(actual.columns)
    assert not {"days_to_churn", "dwlltype", "pcown", "occup", "occup_a"} & set(
        actual.columns
    )
    np.testing.assert_allclose(actual[numeric.columns], numeric)
    np.testing.assert_allclose(actual.revenue_per_mou, ratio.fillna(ratio.median()))
    assert actual.area.tolist() == pd.Categorical(raw.area).codes.tolist()
    assert actual.truck.tolist() == (raw.truck == raw.truck.mode()[0]).tolist()
    marital_dummies = pd.get_dummies(raw.marital, drop_first=True)
    assert (
        actual.filter(like="marital_").to_numpy() == marital_dummies.to_numpy()
    ).all()


def test_saved_cleaner_applies_fitted_transform_to_new_rows(spark, tmp_path):
    schema = "customerid bigint, revenue string, mou double, area string, rv string"
    train_df = local_table(
        spark, [(1, "10", 9.0, "A", "No"), (2, "30", 9.0, "B", "No")], schema
    )
    Cleaner.fit(train_df).save(str(tmp_path))
    new_df = local_table(
        spark,
        [(3, "n/a", -1.0, "never seen", None), (4, "5", math.inf, "B", "No")],
        schema,
    )
    cleaned_df = (
        Cleaner.load(spark, str(tmp_path)).transform(new_df).orderBy("customerid")
    )
    assert cleaned_df.select("revenue", "revenue_per_mou", "area", "rv").collect() == [
        (20, 2, -1, 0),
        (5, 0.5, 1, 1),
    ]


def test_snapshot_without_target_column_is_rejected(spark, awkward, tmp_path):
    data_dir = write_tables(
        tmp_path, subscribers=awkward["subscribers"].drop_columns("churndep")
    )
    with pytest.raises(ValueError, match="churndep"):
        preparation.training_set_build(spark, data_dir)


def test_training_set_labels_splits_and_output_files(
    spark, awkward, awkward_dir, tmp_path
):
    actual = preparation.training_set_build(
        spark, awkward_dir, output_dir=str(tmp_path), horizon=30
    ).toPandas()
    days = (
        awkward["subscribers"]
        .to_pandas()
        .set_index("customerid")
        .days_to_churn[actual.customerid]
        .to_numpy()
    )
    assert actual.customerid.nunique() == len(actual) == len(awkward["subscribers"])
    assert (actual.duration_days == np.nan_to_num(days, nan=730).clip(1, 730)).all()
    assert (actual.event_observed == (days <= 730)).all()
    for horizon in (30, 60, 90, 180):
        assert (actual[f"churn_{horizon}d"] == (days <= horizon)).all()
    for _, stratum in actual.groupby("churn_30d"):
        assert (stratum.split == "test").sum() == math.ceil(len(stratum) / 5)

    split_sizes = actual.split.value_counts().to_dict()
    stored = pd.read_parquet(tmp_path / "training_set" / "split=train")
    assert len(stored) == split_sizes["train"]
    assert stored.drop_rate.notna().all()
    summary = pd.read_csv(
        next((tmp_path / "split_summary").glob("*.csv")), index_col="split"
    )
    assert summary.n.to_dict() == split_sizes
    np.testing.assert_allclose(
        summary.churn_rate, actual.groupby("split").churn_30d.mean()
    )


def test_splits_and_folds_have_exact_sizes_in_strata_of_any_size(spark):
    sizes = [1, 2, 3, 4, 5, 6, 11, 5_003]
    input_df = local_table(
        spark, enumerate(np.repeat(sizes, sizes).tolist()), "id bigint, size int"
    )

    def assign_split_and_fold(df, seed):
        return with_fold(
            with_split(df, "size", "id", seed), "size", "id", seed=seed
        ).toArrow()

    assigned = assign_split_and_fold(input_df, 42)
    assert_same_rows(assign_split_and_fold(input_df.repartition(7), 42), assigned)
    assert assign_split_and_fold(input_df, 43)["fold"] != assigned["fold"]
    for size, stratum in assigned.to_pandas().groupby("size"):
        test_size = math.ceil(size / 5)
        assert (stratum.split == "test").sum() == test_size
        assert (stratum.split == "calibration").sum() == math.ceil(
            (size - test_size) / 4
        )
        assert np.bincount(stratum.fold, minlength=5).tolist() == [
            size // 5 + (i < size % 5) for i in range(5)
        ]
    correlations = np.corrcoef([stratum.id, stratum.fold, stratum.split == "test"])
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_cohort_sample_is_capped_deterministic_and_keeps_small_cohorts_intact(
    spark, awkward, awkward_dir, tmp_path
):
    scored = awkward["scored_cohorts"]
    sample = preparation.cohort_sample(spark, awkward_dir, size=100).toArrow()
    reversed_dir = write_tables(tmp_path, scored_cohorts=scored[::-1])
    assert_same_rows(
        preparation.cohort_sample(spark, reversed_dir, size=100).toArrow(), sample
    )
    matched = sample.to_pandas().merge(
        scored.to_pandas(), on=["cohort", "score_id", "customerid", "churn_score"]
    )
    assert matched.score_id.nunique() == len(sample)
    for cohort, size in scored.to_pandas().cohort.value_counts().items():
        cohort_rows = matched[matched.cohort == cohort]
        assert sorted(cohort_rows.draw_no) == list(range(1, min(size, 100) + 1))
        assert (cohort_rows.cohort_size == size).all()


def test_oversampling_interpolates_between_nearest_minority_neighbours(
    spark, awkward, awkward_dir
):
    raw = awkward["subscribers"].to_pandas().set_index("customerid")
    minority = raw.loc[raw.days_to_churn <= 90, list(MODEL_INPUTS)].fillna(0)
    result = preparation.minority_oversampling(spark, awkward_dir).toArrow()
    assert_same_rows(
        preparation.minority_oversampling(spark, awkward_dir).toArrow(), result
    )
    synthetic = result.to_pandas()
    assert sorted(synthetic.synthetic_no) == list(
        range(1, len(raw) - 2 * len(minority) + 1)
    )
    assert (synthetic.churn_90d == 1).all()
    assert (synthetic.customerid != synthetic.neighbour_id).all()
    assert synthetic.gap.between(0, 1, inclusive="left").all()
    assert 0.4 < synthetic.gap.mean() < 0.6
    start = minority.loc[synthetic.customerid].to_numpy()
    end = minority.loc[synthetic.neighbour_id].to_numpy()
    fifth_neighbour_distance = np.sort(
        np.linalg.norm(start[:, None] - minority.to_numpy(), axis=2)
    )[:, 5]
    assert (
        np.linalg.norm(end - start, axis=1) <= fifth_neighbour_distance + 1e-9
    ).all()
    np.testing.assert_allclose(
        synthetic[list(MODEL_INPUTS)],
        start + synthetic.gap.to_numpy()[:, None] * (end - start),
    )
