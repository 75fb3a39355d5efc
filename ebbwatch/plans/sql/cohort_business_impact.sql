WITH labelled AS ($_by_cohort)
SELECT grp AS cohort, threshold AS optimal_threshold, recall AS optimal_recall, "precision" AS optimal_precision,
    monthly_savings, 12 * monthly_savings AS annual_savings, churners_caught, wasted_offers,
    1200 * churners AS baseline_loss
FROM ($_best_threshold) WHERE p BETWEEN 1 AND n - 1
