SELECT label, n, positives, positives / nullif(n, 0) AS churn_rate
FROM (
    SELECT count(*) AS n, count(*) FILTER (churndep = 1) AS churndep,
        count(*) FILTER (days_to_churn <= 30) AS churn_30d, count(*) FILTER (days_to_churn <= 60) AS churn_60d,
        count(*) FILTER (days_to_churn <= 90) AS churn_90d, count(*) FILTER (days_to_churn <= 180) AS churn_180d
    FROM ($_snapshot)
) UNPIVOT (positives FOR label IN (COLUMNS(* EXCLUDE (n))))
