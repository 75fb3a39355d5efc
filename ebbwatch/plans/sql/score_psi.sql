WITH observed AS (SELECT cohort, 'score' AS feature, churn_score AS value FROM scored_cohorts)
SELECT cohort, n, psi AS score_psi, status AS score_status FROM ($_psi)
