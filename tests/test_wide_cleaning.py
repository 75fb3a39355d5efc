"""Missing-value imputation on wide tables."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.models.cleaner import Cleaner
from ebbwatch.operators.encoding import build_codebook


def test_wide_imputation_skips_whole_stage_codegen(spark, capsys):
    value_expr = (
        "array(double(NULL), double('NaN'), double('-Infinity'), 0.5D)[int(id)]"
    )
    df = spark.range(4).selectExpr(*(f"{value_expr} AS x{i}" for i in range(40)))
    cleaned_df = Cleaner(
        {f"x{i}": float(i) for i in range(40)}, {}, build_codebook(df)
    ).transform(df)
    cleaned_df.explain()
    assert re.search(r"^Project \[", capsys.readouterr().out, re.MULTILINE)
    assert [list(row) for row in cleaned_df.collect()] == [list(range(40))] * 3 + [
        [0.5] * 40
    ]


@pytest.mark.parametrize("n", [2_000, 2_001])
def test_medians_are_exact_without_unpivoting(spark, monkeypatch, n):
    monkeypatch.delattr("ebbwatch.functions.features.stacked")
    rng = np.random.default_rng(n)
    columns = {
        "negative": rng.normal(-3, 5, n),
        "adjacent": 1 + np.arange(n) * np.finfo(float).eps,
        "halved": np.resize([-7.0, 1e9], n),
        "zeros": np.resize([-0.0, 0.0, -1.0, 1.0], n),
        "gappy": np.where(
            np.arange(n) % 3, rng.lognormal(size=n), np.resize([np.nan, np.inf], n)
        ),
    }
    df = spark.createDataFrame(
        pa.table(columns | {"absent": pa.nulls(n, pa.float64())})
    )
    expected = {
        name: np.quantile(values[np.isfinite(values)], 0.5)
        for name, values in columns.items()
    }
    assert Cleaner.fit(df).stored_medians == expected | {"absent": 0.0}
