"""Ordering, quantile and join operators that avoid data skew by spreading large groups across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.joins import (
    join_salted,
    join_summary,
    local_table,
    materialise_summary,
)
from ebbwatch.operators.ordering import (
    RANGE,
    with_running_totals,
    with_search_position,
    with_value_range,
)
from ebbwatch.operators.quantiles import exact_percentiles
from ebbwatch.session import BROADCAST_ROWS, ROWS_PER_RANGE
from tests.support import settings

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def test_ranges_are_ordered_and_balanced_for_narrow_distribution(spark):
    df = spark.range(40_000).select((0.1 + F.rand(1) * 1e-9).alias("value"))
    with settings(spark, {ROWS_PER_RANGE: 500}):
        bucketed = with_value_range(df, "value").toPandas().sort_values("value")
    assert bucketed[RANGE].is_monotonic_increasing
    assert bucketed.groupby(RANGE).size().max() < 2_000


def test_signed_zeros_map_to_same_range(spark):
    df = local_table(spark, [(-0.0,), (0.0,)], "value double")
    assert with_value_range(df, "value").select(RANGE).distinct().count() == 1


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_range_boundaries(
    spark, as_if_large, descending
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(["hot", "hot", "cold", None], 600),
            "position": rng.normal(size=600),
            "weight": rng.integers(0, 9, 600),
        }
    )
    bucketed_df = with_value_range(spark.createDataFrame(pdf), "position")
    actual = with_running_totals(
        bucketed_df, ["key"], "position", ["weight"], descending
    ).toPandas()
    actual = actual.sort_values("position", ascending=not descending)
    weights = actual.groupby("key", dropna=False).weight
    assert len(actual) == len(pdf)
    assert actual[RANGE].nunique() > 10
    assert actual.weight_through.tolist() == weights.cumsum().tolist()
    assert actual.weight_total.tolist() == weights.transform("sum").tolist()


def test_percentiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.normal(size=777),
        "one value holds most rows": np.where(
            rng.random(500) < 0.7, 3.0, rng.exponential(9, 500)
        ),
        "extreme": np.array([-1e300, 1e-300, 0.0, -0.0, 1e300]),
        "single": np.array([4.5]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    percents = [0, 1, 2.5, 30, 50, 99, 100]
    actual = exact_percentiles(
        local_table(spark, rows, "key string, value double"), ["key"], percents
    ).collect()
    assert {row.key: row.n for row in actual} == {
        name: len(values) for name, values in groups.items()
    }
    for row in actual:
        assert row.percentiles == pytest.approx(
            np.percentile(groups[row.key], percents), rel=1e-12
        )


def test_out_of_range_percentiles_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        exact_percentiles(
            local_table(spark, [], "key string, value double"), ["key"], [101]
        )


@pytest.mark.parametrize(
    "grid", [[], [2.0], [1.0, 1.0, 2.0, 4.0], [1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 5.0]]
)
def test_search_position_matches_searchsorted_right(spark, grid):
    values = np.arange(0, 6.5, 0.5).tolist()
    df = local_table(
        spark, [(grid, value) for value in values], "grid array<double>, value double"
    )
    actual = with_search_position(df, "grid", "value", len(grid), "position").collect()
    assert [row.position for row in actual] == np.searchsorted(
        grid, values, side="right"
    ).tolist()


def test_salted_join_splits_hot_key_and_preserves_all_rows(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 1_000
    )
    left_df = spark.range(60_000, numPartitions=8).select("id", join_key.alias("key"))
    right_df = spark.range(900).selectExpr("int(id) AS key", "id * 2 AS twice")
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined = (
            join_salted(left_df, right_df, ["key"], "left")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined.id) == list(range(60_000))
    assert joined.twice.equals((joined.key * 2).where(joined.key < 900))
    assert joined[joined.key == 0].groupby("task").size().max() < 10_000


def test_summary_is_broadcast_only_within_row_limit(spark, capsys):
    df = spark.range(100).selectExpr("id % 10 AS key")
    summary_df = spark.range(10).selectExpr("id AS key", "-id AS negated")
    for limit, is_broadcast in ((10, True), (9, False)):
        with settings(spark, {BROADCAST_ROWS: limit, **NO_BROADCAST_NO_AQE_CONF}):
            joined_df = join_summary(df, summary_df, ["key"])
            joined_df.explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
            assert joined_df.where("key = -negated").count() == 100
            assert materialise_summary(summary_df).count() == 10


@pytest.mark.parametrize("limit", [9, 10])
def test_summary_is_computed_once_regardless_of_size(spark, limit):
    udf_calls = spark.sparkContext.accumulator(0)
    summary_df = spark.range(10).select(
        "id", F.udf(lambda value: udf_calls.add(1), "int")("id").alias("costly")
    )
    with settings(spark, {BROADCAST_ROWS: limit}):
        joined_df = join_summary(spark.range(100), summary_df, ["id"])
        assert (
            len(joined_df.collect())
            == len(joined_df.union(joined_df).collect()) / 2
            == 10
        )
        assert udf_calls.value == 10
        materialise_summary(summary_df).collect()
        assert udf_calls.value == 20


def test_summary_with_very_wide_rows_is_not_materialised_locally(spark):
    assert not materialise_summary(
        spark.range(4).select(F.repeat(F.col("id").cast("string"), 10**7).alias("wide"))
    ).isLocal()
