"""Tests for intermediate table cleanup and recovery after a failure."""

import pytest
from pyspark.errors import SparkRuntimeException

from ebbwatch.llm.frames import (
    load_or_compute,
    scratch_tables,
    materialise,
    stored_briefly,
)
from ebbwatch.workspace import path_exists


def exists(df):
    return path_exists(df.sparkSession, df.inputFiles()[0])


def test_tables_are_deleted_when_innermost_scope_exits(spark):
    df = spark.range(0, 3, 1, 1)
    with scratch_tables(spark):
        with scratch_tables(spark):
            inner_df = materialise(df, "inner")
        with stored_briefly(df, "brief") as temp_df:
            outer_df = materialise(temp_df, "outer")
        assert outer_df.count() == 3 and not exists(inner_df) and not exists(temp_df)
    assert exists(materialise(df, "lasting")) and not exists(outer_df)


def test_load_or_compute_reruns_failed_attempt_and_reuses_completed_result(
    spark, tmp_path
):
    intermediates = []

    def compute_doubled_ids():
        intermediates.append(materialise(spark.range(0, 3, 1, 1), "numbers"))
        return intermediates[-1].selectExpr("2 * id AS n")

    with pytest.raises(SparkRuntimeException):
        load_or_compute(
            spark,
            lambda: compute_doubled_ids().filter("assert_true(n < 4) IS NULL"),
            str(tmp_path),
        )
    # Simulate a partial file left by a run that was killed mid-write.
    (tmp_path / "attempt-0").mkdir()
    (tmp_path / "attempt-0" / "part-0.parquet").write_bytes(b"cut off")
    for _ in range(2):
        assert load_or_compute(spark, compute_doubled_ids, str(tmp_path)).collect() == [
            (0,),
            (2,),
            (4,),
        ]
    assert [exists(df) for df in intermediates] == [False, False]
