SELECT cohort, feature, avg(contribution) AS mean_contribution, avg(abs(contribution)) AS mean_abs_contribution,
    (row_number() OVER (PARTITION BY cohort ORDER BY mean_abs_contribution DESC, feature))::INT AS importance_rank
FROM (
    SELECT cohort, feature, weight * (value - avg(value) OVER (PARTITION BY feature)) AS contribution
    FROM ($_cohort_values) JOIN (SELECT unnest(terms, recursive := true) FROM ($_classifier)) USING (feature)
)
GROUP BY cohort, feature
