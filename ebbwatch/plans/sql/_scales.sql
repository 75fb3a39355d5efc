-- Every subscriber's scale under every survival model, with the censored duration.
WITH terms AS (SELECT model_version, unnest(terms, recursive := true) FROM survival_models),
sums AS (
    SELECT model_version, customerid, sum(weight * value ORDER BY feature) AS total
    FROM terms JOIN ($_snapshot_values) USING (feature) GROUP BY ALL
)
SELECT model_version, customerid, days_to_churn, shape, len(terms) AS n_terms,
    model_version = (SELECT max(model_version) FROM survival_models) AS is_current,
    exp(intercept + coalesce(total, 0)) AS scale,
    least(greatest(coalesce(days_to_churn, 730), 1), 730) AS duration,
    coalesce(days_to_churn <= 730, false)::INT AS event
FROM (SELECT m.*, customerid, days_to_churn FROM survival_models m, subscribers)
LEFT JOIN sums USING (model_version, customerid)
