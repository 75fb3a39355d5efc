SELECT grp, score, churn_90d AS label
FROM scored_cohorts UNPIVOT (score FOR grp IN (churn_score, baseline_score))
WHERE churn_90d IS NOT NULL
