SELECT customerid,
    1 - exp(-pow(30 / scale, shape)) AS churn_prob_30d, 1 - exp(-pow(60 / scale, shape)) AS churn_prob_60d,
    1 - exp(-pow(90 / scale, shape)) AS churn_prob_90d, 1 - exp(-pow(180 / scale, shape)) AS churn_prob_180d,
    scale * pow(ln(2), 1 / shape) AS median_survival_days
FROM ($_scales) WHERE is_current
