WITH labelled AS (
    SELECT horizon AS grp, -scale AS score, coalesce(days_to_churn <= horizon, false)::INT AS label,
        1 - exp(-pow(horizon / scale, shape)) AS probability
    FROM ($_scales), unnest([30, 60, 90, 180]) AS horizons(horizon) WHERE is_current
)
SELECT grp AS horizon, n, positives, mean_probability, auroc
FROM ($_quality) JOIN (SELECT grp, avg(probability) AS mean_probability FROM labelled GROUP BY grp) USING (grp)
