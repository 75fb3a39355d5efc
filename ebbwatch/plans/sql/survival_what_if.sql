WITH model AS (FROM survival_models ORDER BY model_version DESC LIMIT 1),
medians AS (SELECT feature, median(value) AS middle FROM ($_snapshot_values) GROUP BY feature),
profiles AS (
    SELECT weight,
        coalesce(if(feature IN ('months', 'revenue', 'mou', 'eqpdays', 'custcare'), trunc(middle), middle), 0) AS a,
        CASE feature WHEN 'months' THEN least(a + 12, 72) WHEN 'revenue' THEN least(a + 30, 200)
            WHEN 'mou' THEN greatest(a - 200, 0) WHEN 'eqpdays' THEN least(a + 200, 800)
            WHEN 'custcare' THEN least(a + 5, 20) ELSE a
        END AS b
    FROM (SELECT unnest(terms, recursive := true) FROM model) LEFT JOIN medians USING (feature)
), scales AS (
    SELECT shape, exp(intercept + (SELECT coalesce(sum(weight * a), 0) FROM profiles)) AS scale_a,
        exp(intercept + (SELECT coalesce(sum(weight * b), 0) FROM profiles)) AS scale_b
    FROM model
)
SELECT t::INT AS t, exp(-pow(t / scale_a, shape)) AS survival_a, exp(-pow(t / scale_b, shape)) AS survival_b,
    survival_a - survival_b AS churn_difference,
    scale_a * pow(ln(2), 1 / shape) AS median_a, scale_b * pow(ln(2), 1 / shape) AS median_b
FROM scales, range(1, 731) AS days(t)
