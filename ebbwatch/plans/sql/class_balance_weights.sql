SELECT target, class_value, n, n / total AS share, total / (2 * n) AS balanced_weight,
    if(class_value = 1, (total - n) / n, 1) AS boosting_weight
FROM (
    SELECT target, class_value, count(*) AS n, (SELECT count(*) FROM subscribers) AS total
    FROM (SELECT churndep, coalesce(days_to_churn <= 90, false)::INT AS churn_90d FROM ($_snapshot))
    UNPIVOT (class_value FOR target IN (churndep, churn_90d))
    GROUP BY target, class_value
)
