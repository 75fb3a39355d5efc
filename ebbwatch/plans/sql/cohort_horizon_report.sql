WITH outcomes AS (
    SELECT {'cohort': cohort, 'horizon': horizon} AS grp, churn_score AS score,
        CASE WHEN churned_at <= scored_at THEN NULL
            WHEN scored_at + to_hours(24 * horizon) > (SELECT max(scored_at) FROM scored_cohorts) THEN NULL
            WHEN churned_at <= scored_at + to_hours(24 * horizon) THEN 1
            ELSE 0
        END AS label
    FROM scored_cohorts LEFT JOIN ($_departures) USING (customerid), unnest([30, 60, 90, 180]) AS horizons(horizon)
), labelled AS (FROM outcomes WHERE label IS NOT NULL)
SELECT grp.cohort, grp.horizon, coalesce(measured.n, 0) AS n_labelled, churn_rate, auroc, auprc, brier,
    threshold AS optimal_threshold, churners_caught, wasted_offers, monthly_savings
FROM (SELECT DISTINCT grp FROM outcomes)
LEFT JOIN ($_quality) measured USING (grp)
LEFT JOIN (FROM ($_best_threshold) WHERE p BETWEEN 1 AND n - 1) USING (grp)
