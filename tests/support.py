"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "subscribers",
    "export_lines",
    "scored_cohorts",
    "score_feed",
    "churn_notices",
    "usage_events",
    "classifier_models",
    "survival_models",
)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_tables(folder, **tables) -> str:
    """Write Arrow tables to a directory as Parquet files and return its path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def append_input_file(folder, name, rows: pa.Table) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def replace_column(table: pa.Table, name, values) -> pa.Table:
    """Replace a column's values, keeping its type."""
    field = table.schema.field(name)
    return table.set_column(
        table.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: [str(row[field.name]) for field in fields_floats_last],
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with a relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                assert math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=1e-12
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def pairwise_auroc(scores, labels) -> float:
    """Compute AUROC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2
    )


def numpy_psi(reference, current, bin_edges=None) -> float:
    """Compute the population stability index (PSI) using NumPy quantiles and histograms."""
    if bin_edges is None:
        bin_edges = np.quantile(reference, np.arange(11) / 10) + np.array(
            [-1e-8, *[0] * 9, 1e-8]
        )
    expected, actual = (
        np.maximum(np.histogram(values, bin_edges)[0] / len(values), 1e-6)
        for values in (reference, current)
    )
    return float(((actual - expected) * np.log(actual / expected)).sum())
