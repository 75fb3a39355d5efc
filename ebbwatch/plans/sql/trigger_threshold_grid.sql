SELECT psi_threshold, auroc_threshold, count(*)::INT AS n_cohorts, (count(*) FILTER (fires))::INT AS n_triggers,
    min(cohort) FILTER (fires) AS first_trigger
FROM (
    SELECT *, score_psi > psi_threshold OR auroc < auroc_threshold OR n_drifted_features > 2 AS fires
    FROM ($cohort_monitoring_report),
        unnest([0.1, 0.15, 0.2, 0.25]::DOUBLE[]) AS a(psi_threshold),
        unnest([0.65, 0.7, 0.75, 0.8]::DOUBLE[]) AS b(auroc_threshold)
)
GROUP BY ALL
