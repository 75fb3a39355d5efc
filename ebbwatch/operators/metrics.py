"""Exact classifier metrics and curves for any number of groups at once.

Inputs have non-null key columns, a non-null ``score`` and a ``label`` that is
1, 0 or null while unknown. Tied scores are aggregated before sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator, share
from ebbwatch.functions.features import stacked
from ebbwatch.operators.ordering import RANGE, with_running_totals, with_value_range
from ebbwatch.operators.quantiles import build_interpolation_exprs

DECISION_THRESHOLD = 0.5
# Threshold sweep percentiles: the lower bound, the median (also evaluated) and the upper bound.
SWEEP_PERCENTS = (1, 50, 99)


def select_scores(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Project a score column and a label column into the metrics input schema."""
    return df.select(
        *keys, F.col(score_col).alias("score"), F.col(label_col).alias("label")
    )


def unpivot_model_scores(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot the score columns of labelled rows, storing each column name in ``model``."""
    labelled = df.filter(F.col(label_col).isNotNull()).withColumn(
        "label", F.col(label_col)
    )
    return stacked(labelled, [*keys, "label"], score_cols, "model", "score")


def has_both_classes() -> Column:
    """Check that a group has both ``positives`` and ``negatives``, as ranking metrics require."""
    return (F.col("positives") > 0) & (F.col("negatives") > 0)


def count_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score, with its range ID and counts by label."""
    return (
        with_value_range(scored_df.select(*keys, "score", "label"), "score")
        .groupBy(*keys, RANGE, "score")
        .agg(
            F.expr("count_if(label = 1) AS pos"),
            F.expr("count_if(label = 0) AS neg"),
            F.expr("count(*) AS size"),
        )
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Add ``tp`` and ``fp`` at or above each score, and the group's ``positives`` and ``negatives``."""
    totals_df = with_running_totals(
        counts_df, keys, "score", ["pos", "neg", "size", *also], descending=True
    )
    return totals_df.withColumnsRenamed(
        {
            "pos_through": "tp",
            "neg_through": "fp",
            "pos_total": "positives",
            "neg_total": "negatives",
        }
    )


def _score_aggregates() -> dict[str, Column]:
    return {
        "n": F.sum("size"),
        "positives": F.sum("pos"),
        "negatives": F.sum("neg"),
        "score_sum": F.expr("sum(score * size)"),
        "squared_error": F.expr("sum(pos * pow(1 - score, 2) + neg * pow(score, 2))"),
    }


def pair_wins(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the class counts and the Mann-Whitney U statistic (``wins``) for each group.

    ``wins`` counts the positive-negative pairs in which the positive scores higher,
    with ties counting half. Pairs are counted within each range, and across ranges
    from the range totals, so they are never enumerated.
    """
    agg_exprs = _score_aggregates()
    score_window = Window.partitionBy(RANGE, *keys).orderBy("score")
    range_window = Window.partitionBy(*keys).orderBy(RANGE)
    return (
        count_by_score(scored_df, keys)
        .withColumn("beaten", F.sum("neg").over(score_window) - F.col("neg") / 2)
        .groupBy(*keys, RANGE)
        .agg(
            F.expr("sum(pos * beaten) AS wins"),
            *(agg_exprs[name].alias(name) for name in agg_exprs),
        )
        .withColumn(
            "beaten", F.sum("negatives").over(range_window) - F.col("negatives")
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(wins + double(positives) * beaten) AS wins"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
    )


def _metric_columns() -> list[Column]:
    return [
        F.col("n"),
        F.col("positives"),
        F.col("negatives"),
        F.expr("positives + negatives AS n_labelled"),
        F.expr("try_divide(positives, positives + negatives) AS churn_rate"),
        F.expr("score_sum / n AS mean_score"),
        F.expr("try_divide(wins, double(positives) * negatives) AS auroc"),
        F.expr(
            "try_divide(squared_error, positives + negatives) AS mean_squared_error"
        ),
        F.when(
            has_both_classes(), F.expr("squared_error / (positives + negatives)")
        ).alias("brier"),
    ]


def compute_discrimination_metrics(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute row counts, ``churn_rate``, ``mean_score``, ``auroc`` and ``brier`` for each group.

    The last two are null unless both classes are present; ``mean_squared_error``
    is the Brier score without that condition.
    """
    return pair_wins(scored_df, keys).select(*keys, *_metric_columns())


def compute_quality_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the :func:`compute_discrimination_metrics` columns plus ``auprc`` (stepwise average precision).

    The same sorted counts give the array ``p50_p90`` of all scores and the ``sweep_percentiles``
    of the labelled ones, so a threshold sweep does not need to rank the scores again.
    """
    agg_exprs = _score_aggregates()
    ranks, p50_p90 = build_interpolation_exprs([50, 90])
    labelled_ranks, sweep_percentiles = build_interpolation_exprs(
        SWEEP_PERCENTS, "positives + negatives", "picked_labelled"
    )
    labelled_below_expr = "if(pos + neg > 0, positives + negatives - tp - fp, NULL)"

    def get_scores_at_ranks(rank_exprs: Sequence[str], count_below_expr: str) -> Column:
        return F.array(
            *(
                F.expr(f"max(if({count_below_expr} <= {rank}, score, NULL))")
                for rank in rank_exprs
            )
        )

    totals_df = (
        with_cumulative_counts(count_by_score(scored_df, keys), keys)
        .withColumnRenamed("size_total", "n")
        .groupBy(*keys)
        .agg(
            F.expr("sum(pos * (negatives - fp + neg / 2)) AS wins"),
            F.expr("sum(pos * try_divide(tp, tp + fp)) AS precision_sum"),
            get_scores_at_ranks(ranks, "n - size_through").alias("picked"),
            get_scores_at_ranks(labelled_ranks, labelled_below_expr).alias(
                "picked_labelled"
            ),
            *(agg_exprs[name].alias(name) for name in agg_exprs),
        )
    )
    auprc = F.when(
        has_both_classes(), F.col("precision_sum") / F.col("positives")
    ).alias("auprc")
    percentiles = p50_p90.alias("p50_p90"), sweep_percentiles.alias("sweep_percentiles")
    return totals_df.select(*keys, *_metric_columns(), auprc, *percentiles)


def compute_binned_auroc(
    labelled: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    """Approximate ``auroc`` from binned score counts, with a guaranteed ``error_bound``.

    Only the counts are shuffled. Pairs in the same bin count as ties, which adds
    an error of at most 0.5 per pair, and only in bins whose scores differ.
    """
    negatives_below = (
        F.sum("neg").over(Window.partitionBy(*keys).orderBy("cell")) - F.col("neg") / 2
    )
    num_pairs = F.sum("pos").cast("double") * F.sum("neg")
    return (
        labelled.groupBy(*keys, F.rint(F.col("score") / bin_width).alias("cell"))
        .agg(
            F.expr("sum(label) AS pos"),
            F.expr("sum(1 - label) AS neg"),
            F.expr("min(score) < max(score) AS blurred"),
        )
        .withColumn("beaten", negatives_below)
        .groupBy(*keys)
        .agg(
            F.try_divide(F.expr("sum(pos * beaten)"), num_pairs).alias("auroc"),
            F.try_divide(F.expr("sum(if(blurred, pos / 2 * neg, 0))"), num_pairs).alias(
                "error_bound"
            ),
        )
    )


def roc_curve(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the corner points of each group's ROC curve, numbered from the origin (0, 0).

    An intermediate point is dropped if its incoming and outgoing steps are equal.
    """
    counts_df = count_by_score(labelled, keys)
    step = F.struct("pos", "neg")
    first_step = F.struct(
        *(F.max_by(name, "score").alias(name) for name in ("pos", "neg"))
    )
    range_window = Window.partitionBy(*keys).orderBy(F.desc(RANGE))
    boundaries_df = (
        counts_df.groupBy(*keys, RANGE)
        .agg(F.max("score").alias("top_score"), first_step.alias("first_step"))
        .select(
            *keys,
            RANGE,
            F.first("top_score").over(range_window).alias("top_score"),
            F.lead("first_step").over(range_window).alias("step_after_range"),
        )
    )
    score_window = Window.partitionBy(RANGE, *keys).orderBy(F.desc("score"))
    next_step = F.coalesce(F.lead(step).over(score_window), F.col("step_after_range"))
    is_corner = (F.col("score") == F.col("top_score")) | ~step.eqNullSafe(next_step)
    flagged_df = counts_df.join(boundaries_df, [*keys, RANGE]).withColumn(
        "corner", indicator(is_corner)
    )

    point = F.expr("struct(corner_through AS point_no, score AS threshold, tp, fp)")
    origin = F.expr(
        "struct(0L AS point_no, double(null) AS threshold, 0L AS tp, 0L AS fp)"
    )
    points = F.when(F.col("corner_through") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        with_cumulative_counts(
            flagged_df.drop("top_score", "step_after_range"), keys, also=["corner"]
        )
        .filter((F.col("corner") == 1) & has_both_classes())
        .select(*keys, "positives", "negatives", F.inline(points))
        .withColumns({"tpr": F.expr("tp / positives"), "fpr": F.expr("fp / negatives")})
        .drop("positives", "negatives")
    )


def precision_recall_curve(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision and recall at each distinct score, numbered ascending, plus the endpoint (1, 0)."""
    counts_df = count_by_score(labelled, keys).withColumn("point", F.lit(1))
    point = F.expr("""struct(
        point_total - point_through + 1 AS point_no, score AS threshold,
        tp / (tp + fp) AS precision, tp / positives AS recall
    )""")
    endpoint = F.expr("""struct(
        point_total + 1 AS point_no, double(null) AS threshold, 1D AS precision, 0D AS recall
    )""")
    points = F.when(F.col("point_through") == 1, F.array(point, endpoint)).otherwise(
        F.array(point)
    )
    return (
        with_cumulative_counts(counts_df, keys, also=["point"])
        .filter(F.col("positives") > 0)
        .select(*keys, F.inline(points))
    )


def calibration_curve(
    labelled: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed churn rate in equal-width, right-inclusive score bins."""
    bin_index = sum(indicator(F.col("score") > edge / bins) for edge in range(1, bins))
    return labelled.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_predicted"),
        F.avg("label").alias("fraction_positive"),
    )


def class_report(
    labelled: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute precision, recall, F1 and support for each class, with macro and weighted averages."""
    predicted_positive = F.col("score") >= threshold
    actual_positive = F.col("label") == 1
    confusion_df = labelled.groupBy(*keys).agg(
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    negatives = tn + fp
    positives = tp + fn
    n = tp + fp + fn + tn

    def build_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": share(true_pos, true_pos + false_pos),
            "recall": share(true_pos, true_pos + false_neg),
            "f1": share(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    retained_metrics = build_class_metrics(tn, fn, fp)
    churned_metrics = build_class_metrics(tp, fp, fn)

    def build_report_row(
        name: str, churned_weight: Column | float, support: Column
    ) -> Column:
        weighted_metrics = (
            (
                (1 - churned_weight) * retained_metrics[metric]
                + churned_weight * churned_metrics[metric]
            ).alias(metric)
            for metric in retained_metrics
        )
        return F.struct(
            F.lit(name).alias("row_name"), *weighted_metrics, support.alias("support")
        )

    report_rows = F.array(
        build_report_row("0", 0.0, negatives),
        build_report_row("1", 1.0, positives),
        build_report_row("macro avg", 0.5, n),
        build_report_row("weighted avg", share(positives, n), n),
    )
    return confusion_df.select(
        *keys, F.inline(report_rows), share(tp + tn, n).alias("accuracy")
    )


def compare_models(
    df: DataFrame,
    keys: Sequence[str],
    model_col: str,
    baseline_col: str,
    label_col: str,
) -> DataFrame:
    """Compute model and baseline metrics, and the model's improvement, for each group with both classes."""
    metric_names = ("auroc", "auprc", "brier")

    def get_model_metric(score_col: str, metric: str) -> Column:
        return F.max(F.when(F.col("model") == score_col, F.col(metric)))

    return (
        compute_quality_metrics(
            unpivot_model_scores(df, keys, [model_col, baseline_col], label_col),
            [*keys, "model"],
        )
        .filter(has_both_classes())
        .groupBy(*keys, "n")
        .agg(
            *(
                get_model_metric(model_col, metric).alias(metric)
                for metric in metric_names
            ),
            *(
                get_model_metric(baseline_col, metric).alias(f"baseline_{metric}")
                for metric in metric_names
            ),
        )
        .withColumns(
            {
                "auroc_lift": F.col("auroc") - F.col("baseline_auroc"),
                "auprc_lift": F.col("auprc") - F.col("baseline_auprc"),
                "brier_gain": F.col("baseline_brier") - F.col("brier"),
            }
        )
    )
