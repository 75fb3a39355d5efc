SELECT cohort,
    CASE WHEN churn_score > 0.2 THEN 'High' WHEN churn_score > 0.12 THEN 'Medium' ELSE 'Low' END AS risk_band,
    count(*) AS n, n / sum(n) OVER (PARTITION BY cohort) AS share, avg(churn_score) AS mean_score,
    count(churn_90d) AS n_labelled, avg(churn_90d) AS churn_rate
FROM scored_cohorts GROUP BY cohort, risk_band
