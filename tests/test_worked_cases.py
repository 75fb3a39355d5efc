"""Test jobs on small synthetic inputs against results calculated by hand, independently of the SQL definitions."""

import math

import pyarrow as pa
import pytest

from ebbwatch.plans import exploration, preparation, served, survival, usage
from tests.awkward import DAY_MICROS, BASE_TIMESTAMP_MICROS
from tests.support import write_tables


def day(offset):
    return BASE_TIMESTAMP_MICROS + offset * DAY_MICROS


@pytest.fixture
def given(awkward, tmp_path):
    """Provide a function that writes a table, with unspecified columns null, and returns the data directory."""

    def write_table(table_name, columns, rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return write_tables(
            tmp_path,
            **{table_name: pa.Table.from_pylist(records, awkward[table_name].schema)},
        )

    return write_table


def test_thirty_days_of_inactivity_count_as_churn(spark, given):
    # The observation window ends on day 45 because events with a null customer ID are ignored.
    active_days = {1: [-1, 10, 41], 2: [0, 30, 45], None: [50]}
    data_dir = given(
        "usage_events",
        "customerid started_at",
        [(cid, day(d)) for cid, days in active_days.items() for d in days],
    )
    result_df = usage.inactivity_time_to_event(spark, data_dir).drop(
        "snapshot_date", "churn_90d", "churn_180d"
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 40, 1, 0, 1),
        (0, 2, 45, 0, 0, 0),
        (1, 1, 10, 1, 1, 1),
        (1, 2, 15, 0, 0, 0),
    ]


def test_usage_is_summed_per_cohort(spark, given):
    call = (2, 1, day(0), " Outbound", "dropped", 180, 250)
    rows = [
        (1, 1, day(-1), "care", None, 60, 100),
        call,
        call,
        (3, 1, day(25), "sms", "BLOCKED", None, -50),
    ]
    rows.append((4, 1, day(60), "inbound", "unanswered", 0, None))
    data_dir = given(
        "usage_events",
        "event_id customerid started_at kind outcome duration_s charge_cents",
        rows,
    )
    assert sorted(usage.usage_cohort_features(spark, data_dir).collect()) == [
        (1, 0, 1, 1.0, 1.0, 0, 0, 1, 0, 0, 0, 0, None, None, 1),
        (1, 1, 2, 3.0, 2.0, 1, 0, 0, 0, 1, 1, 0, 2.0, 1.0, 5),
        (1, 3, 1, 0.0, 0.0, 0, 1, 0, 0, 0, 0, 1, None, None, 30),
    ]


def test_quality_metrics_use_only_matured_labels(spark, given):
    notices = [
        (1, 1, day(90), day(95)),
        (2, 2, day(5), day(6)),
        (3, 2, None, day(7)),
        (4, 3, day(0), day(1)),
    ]
    given("churn_notices", "notice_id customerid churned_at reported_at", notices)
    events = [
        (1, 1, 0, 0.6),
        (1, 1, 0, 0.6),
        (2, 2, 0, 0.6),
        (3, 3, 0, 0.9),
        (4, None, 0, 0.9),
        (5, 4, 10, 0.1),
    ]
    events += [(6, 4, 11, 0.9), (7, 4, 100, None)]
    rows = [
        (event_id, "main", customer_id, day(offset), score)
        for event_id, customer_id, offset, score in events
    ]
    (metrics,) = served.delayed_label_quality(
        spark,
        given(
            "score_feed", "event_id deployment customerid scored_at churn_score", rows
        ),
    ).collect()
    assert metrics[2:] == pytest.approx((6, 3, 1 / 3, 0.75, (0.16 + 0.36 + 0.01) / 3))


def test_scenario_shift_increases_across_cohorts(spark, given):
    rows = [(cohort, cohort, 80.0, 10.0, 20.0, -1.0, 100, 1, 3) for cohort in (2, 3, 6)]
    data_dir = given(
        "scored_cohorts",
        "score_id cohort revenue recchrge overage mou eqpdays custcare months",
        rows,
    )
    unshifted, quarter_shift, full_shift = sorted(
        preparation.scenario_shift(spark, data_dir).collect()
    )
    assert unshifted[2:10] == (0, 80, 10, 20, -1, 100, 1, None)
    assert quarter_shift[2:10] == pytest.approx((0.25, 85, 10.5, 21.5, 0, 110, 2, 85))
    assert full_shift[2:] == pytest.approx(
        (1, 100, 12, 26, 0, 140, 3, 100, 0.75, 140 / 91, 2)
    )


def test_ties_are_assigned_to_same_tertile(spark, given):
    given(
        "survival_models",
        "model_version intercept shape terms",
        [(1, math.log(100), 2.0, [("months", math.log(2))])],
    )
    data_dir = given("subscribers", "months", [(None,), (1,), (1,), (2,)])
    assert sorted(
        survival.risk_tertile_survival_curves(spark, data_dir)
        .filter("t = 200")
        .collect()
    ) == [
        (
            "High risk",
            200,
            3,
            pytest.approx((math.exp(-4) + 2 * math.exp(-1)) / 3),
            pytest.approx(0.02),
        ),
        ("Low risk", 200, 1, pytest.approx(math.exp(-0.25)), pytest.approx(0.0025)),
    ]


def collect_non_empty_bins(histogram):
    return {
        row.bin: pytest.approx((row.bin_start, row.n, row.density))
        for row in histogram.filter("n > 0").collect()
    }


def test_score_histograms(spark, given):
    rows = [(0, 0.0), (0, 0.25), (0, 0.5), (0, 0.5), (1, 0.5)]
    hist_df = exploration.score_histogram_by_cohort(
        spark, given("scored_cohorts", "cohort churn_score", rows)
    )
    assert hist_df.count() == 100
    assert collect_non_empty_bins(hist_df.filter("cohort = 0")) == {
        0: (0, 1, 25),
        25: (0.25, 1, 25),
        49: (0.49, 2, 50),
    }
    assert collect_non_empty_bins(hist_df.filter("cohort = 1")) == {25: (0.5, 1, 50)}


def test_feature_histograms_are_capped(spark, given):
    given("scored_cohorts", "cohort eqpdays", [(0, 0), (0, 100), (0, None)])
    data_dir = given(
        "subscribers", "churndep months", [("Yes", 0), ("No", 0), (" true", 1_000)]
    )
    by_cohort = exploration.feature_histograms_by_cohort(spark, data_dir)
    assert collect_non_empty_bins(by_cohort) == {
        0: (0, 1, 1 / 5.6),
        34: (95.2, 1, 1 / 5.6),
    }
    by_churn = exploration.feature_histograms_by_churn(spark, data_dir)
    assert collect_non_empty_bins(by_churn.filter("churndep = 1")) == {
        0: (0, 1, 1 / 49),
        39: (955.5, 1, 1 / 49),
    }
    assert collect_non_empty_bins(by_churn.filter("churndep = 0")) == {20: (0, 1, 40)}
