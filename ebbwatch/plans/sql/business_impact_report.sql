WITH labelled AS ($_pooled),
naive AS (
    FROM ($_priced) WHERE NOT is_candidate OR threshold = 0.5 AND churners_caught > 0
    ORDER BY is_candidate DESC LIMIT 1
)
SELECT best.p / best.n AS true_churn_rate, 1200 * best.churners AS baseline_monthly_loss,
    best.threshold AS optimal_threshold, best.recall, best.churners_caught, best.wasted_offers,
    baseline_monthly_loss - best.monthly_savings AS monthly_cost, best.monthly_savings,
    12 * best.monthly_savings AS annual_savings, naive.churners_caught AS naive_caught,
    naive.monthly_savings AS naive_savings, NOT naive.is_candidate AS naive_used_median,
    best.monthly_savings - naive.monthly_savings AS left_on_table
FROM ($_best_threshold) best JOIN naive USING (grp)
