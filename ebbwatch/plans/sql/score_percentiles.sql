SELECT cohort, n, mean_score, q[1] AS min_score, q[2] AS p5, q[3] AS p10, q[4] AS p25, q[5] AS p50, q[6] AS p75,
    q[7] AS p90, q[8] AS p95, q[9] AS max_score
FROM (
    SELECT cohort, count(*) AS n, avg(churn_score) AS mean_score,
        quantile_cont(churn_score, [0, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 1]) AS q
    FROM scored_cohorts GROUP BY cohort
)
