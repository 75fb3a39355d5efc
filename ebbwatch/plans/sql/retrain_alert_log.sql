WITH report AS (SELECT *, DATE '2024-01-01' + 30 * cohort AS cohort_date FROM ($cohort_monitoring_report))
SELECT cohort, cohort_date, 'score_psi' AS rule, score_psi AS measured, 0.2e0 AS threshold,
    'Score PSI is above its limit' AS message
FROM report WHERE score_psi > 0.2
UNION ALL
SELECT cohort, cohort_date, 'auroc', auroc, 0.7e0, 'AUROC is below its limit' FROM report WHERE auroc < 0.7
UNION ALL
SELECT cohort, cohort_date, 'features', n_drifted_features::DOUBLE, 2e0, 'Drifted: ' || drifted_features
FROM report WHERE n_drifted_features > 2
