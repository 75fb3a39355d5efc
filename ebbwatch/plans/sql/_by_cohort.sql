SELECT cohort AS grp, churn_score AS score, churn_90d AS label FROM scored_cohorts WHERE churn_90d IS NOT NULL
