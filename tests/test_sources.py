"""Export parsing, source resolution, sinks and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.csv
import pytest

from ebbwatch.functions.arithmetic import parse_number, strip_thousands_separators
from ebbwatch.operators.joins import local_table
from ebbwatch.plans import exports, preparation
from ebbwatch.sources.schemas import SNAPSHOT_COLUMNS
from ebbwatch.sources.sinks import log_run, read_run_log, write_partitions
from ebbwatch.sources.tables import read_exports, read_subscribers, read_table
from ebbwatch.workspace import get_shared_root
from tests.support import assert_same_rows, settings


def test_header_mapping(spark, awkward_dir):
    assert sorted(
        map(tuple, exports.export_header_mapping(spark, awkward_dir).collect())
    ) == [
        ("long.csv", 1, "CustomerID", "customerid", True, True),
        ("long.csv", 2, " CHURN ", "churndep", True, True),
        ("long.csv", 3, "MonthlyRevenue", "revenue", True, True),
        ("long.csv", 4, "MonthlyMinutes", "mou", True, True),
        ("long.csv", 5, "revenue", "revenue", False, True),
        ("long.csv", 6, 'Odd, "name"', 'odd, "name"', True, True),
        ("long.csv", 7, "ServiceArea", "area", True, True),
        ("short.csv", 1, "months", "months", True, False),
        ("short.csv", 2, "custcare", "custcare", True, False),
        ("short.csv", 3, "customerid", "customerid", True, False),
        ("short.csv", 4, "", "", True, False),
    ]


def test_feature_presence(spark, awkward_dir):
    audit = {
        (row.file_name, row.feature): row
        for row in exports.feature_presence_audit(spark, awkward_dir).collect()
    }
    assert len(audit) == 4 * 14
    assert {
        key for key, row in audit.items() if row.present and row.feature != "drop_rate"
    } == {
        ("long.csv", "revenue_per_mou"),
        ("short.csv", "custcare_rate"),
    }
    assert audit["blank_header.csv", "drop_rate"].present
    assert audit["blank_header.csv", "revenue_per_mou"].absent_inputs == [
        "mou",
        "revenue",
    ]
    assert audit["short.csv", "eqp_age_ratio"].absent_inputs == ["eqpdays"]


def test_every_data_line_is_loaded_or_accounted_for(spark, awkward_dir, tmp_path):
    assert sorted(
        map(tuple, exports.export_line_audit(spark, awkward_dir).collect())
    ) == [
        ("blank_header.csv", "no_header", 1, 2),
        ("long.csv", "blank", 1, 5),
        ("long.csv", "complete", 3, 2),
        ("long.csv", "cut_off", 2, 6),
        ("long.csv", "surplus_fields", 1, 8),
        ("no_header.csv", "no_header", 1, 2),
        ("open_header.csv", "no_header", 1, 2),
        ("short.csv", "complete", 1, 2),
    ]
    loaded = exports.export_snapshot_load(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).orderBy("file_name", "line_no")
    assert loaded.select(
        "customerid", "churndep", "revenue", "mou", "area", "custcare"
    ).collect() == [
        (1, "Yes", 12.5, 100.0, 'A, "B"', None),
        (1, "Yes", 12.5, 100.0, 'A, "B"', None),
        (None, "No", 1024.5, None, None, None),
        (6, None, None, None, None, 2.0),
    ]
    rejected = (
        spark.read.parquet(f"{tmp_path}/rejected_lines")
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [row.line_text for row in rejected] == [
        "1,2",
        "3,No,4",
        '4,No,1,2,3,4,"open',
        "5,No,1,2,3,4,5,6",
        "1,2",
        "1,2",
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/unparsable_cells").collect()) == [
        ("long.csv", "mou", 1, 4, "inf"),
        ("short.csv", "months", 1, 2, "NA"),
    ]


def test_only_valid_thousands_separators_are_stripped(spark):
    cases = {
        " -12,345,678.5 ": -12_345_678.5,
        "1,000": 1_000,
        "1,5": None,
        "0,125": None,
        "1234,567": None,
        ",100": None,
    }
    df = local_table(spark, [(text,) for text in cases], "text string")
    parsed_df = df.select(parse_number(strip_thousands_separators(df.text)))
    assert [row[0] for row in parsed_df.collect()] == list(cases.values())


def test_snapshot_round_trips_through_raw_csv(spark, awkward, tmp_path):
    snapshot = awkward["subscribers"].drop_columns("days_to_churn")
    exported = snapshot.rename_columns(
        [f" {(long or short).upper()} " for short, _, long in SNAPSHOT_COLUMNS]
    )
    (tmp_path / "exports").mkdir()
    pyarrow.csv.write_csv(exported, tmp_path / "exports" / "accounts.csv")
    pyarrow.csv.write_csv(exported, tmp_path / "subscribers.csv")
    expected = pa.Table.from_pylist(
        [
            {
                name: None if value == "" or value != value else value
                for name, value in row.items()
            }
            for row in snapshot.to_pylist()
        ]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        lines = read_exports(spark, str(tmp_path)).orderBy("line_no").collect()
        loaded = (
            exports.export_snapshot_load(spark, str(tmp_path))
            .drop("file_name", "line_no")
            .toArrow()
        )
    expected_lines = (tmp_path / "subscribers.csv").read_text().splitlines()
    assert [(line.line_no, line.line_text) for line in lines] == list(
        enumerate(expected_lines, start=1)
    )
    assert_same_rows(loaded, expected)
    expected_with_string_ids = expected.set_column(
        0, "customerid", expected["customerid"].cast(pa.string())
    )
    assert_same_rows(
        read_subscribers(spark, str(tmp_path)).toArrow(), expected_with_string_ids
    )


def test_jobs_run_on_csv_snapshot_with_string_ids(spark, awkward, tmp_path):
    ids = [f"ACCOUNT-{i}" for i in range(len(awkward["subscribers"]))]
    pyarrow.csv.write_csv(
        awkward["subscribers"].set_column(0, "customerid", [ids]),
        tmp_path / "subscribers.csv",
    )
    folds = preparation.stratified_folds(spark, str(tmp_path)).toPandas()
    assert sorted(folds.customerid) == sorted(ids)
    assert folds.fold.value_counts().between(59, 62).all()
    synthetic = preparation.minority_oversampling(spark, str(tmp_path)).toPandas()
    assert len(synthetic) == len(folds) - 2 * folds.churn_90d.sum()
    assert {*synthetic.customerid, *synthetic.neighbour_id} <= set(
        folds.customerid[folds.churn_90d == 1]
    )


def test_missing_table_error_lists_searched_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="score_feed.parquet"):
        read_table(spark, str(tmp_path), "score_feed")


def test_write_partitions_overwrites_only_incoming_partitions(spark, tmp_path):
    for rows in ([(1, "old"), (2, "old")], [(2, "new")], []):
        stored_df = write_partitions(
            local_table(spark, rows, "part int, age string"),
            str(tmp_path),
            "table",
            ["part"],
        )
    assert sorted(stored_df.collect()) == [(1, "old"), (2, "new")]


def test_log_run_appends_to_run_log(spark, tmp_path):
    log_run(spark, str(tmp_path), "first", {"depth": 4}, {"auroc": 0.7})
    log_run(spark, str(tmp_path), "second", {}, {"auroc": None})
    log_df = (
        read_run_log(spark, str(tmp_path))
        .orderBy("logged_at")
        .select("run_name", "parameters", "metrics")
    )
    assert log_df.collect() == [
        ("first", {"depth": "4"}, {"auroc": 0.7}),
        ("second", {}, {"auroc": None}),
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_root(configured_session)] == recorded_dirs == ["hdfs:///shared"]
