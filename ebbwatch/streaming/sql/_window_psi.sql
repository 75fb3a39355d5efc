-- Score PSI per group of `windowed(deployment, window_start, churn_score)`, each numbered like a cohort.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY deployment, window_start) AS cohort
    FROM windowed WHERE churn_score IS NOT NULL
), observed AS (
    SELECT cohort, 'score' AS feature, churn_score AS value FROM numbered
    UNION ALL SELECT cohort, 'score', churn_score FROM scored_cohorts WHERE cohort = 0
)
SELECT deployment, window_start, n, mean_score, psi AS score_psi, status AS score_status
FROM (SELECT cohort, deployment, window_start, avg(churn_score) AS mean_score FROM numbered GROUP BY ALL)
JOIN ($_psi) USING (cohort)
