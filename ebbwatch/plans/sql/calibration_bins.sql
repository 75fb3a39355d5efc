SELECT model, len(list_filter(range(1, 10), lambda edge: edge / 10 < score))::INT AS bin, count(*) AS n,
    avg(score) AS mean_predicted, avg(churn_90d) AS fraction_positive
FROM scored_cohorts UNPIVOT (score FOR model IN (raw_score, churn_score, baseline_score))
WHERE churn_90d IS NOT NULL GROUP BY ALL
