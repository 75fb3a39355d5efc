WITH observed AS (SELECT cohort, area AS feature, churn_score AS value FROM scored_cohorts WHERE area IS NOT NULL)
SELECT feature AS area, cohort, n, n_reference, psi AS score_psi, status AS score_status FROM ($_psi)
