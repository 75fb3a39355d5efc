-- The tail is one minus the power series of the lower incomplete gamma function.
WITH cells AS (
    SELECT *, (a + b) * n / (n + m) AS expected_a, (a + b) * m / (n + m) AS expected_b,
        if(count(*) OVER (PARTITION BY cohort, feature) = 2, 0.5, 0) AS correction
    FROM ($_value_counts)
), tests AS (
    SELECT cohort, feature, (count(*) - 1)::INT AS dof, count(*) FILTER (b > 0) AS reference_values,
        sum(pow(greatest(abs(a - expected_a) - correction, 0), 2) / expected_a
            + pow(greatest(abs(b - expected_b) - correction, 0), 2) / expected_b) AS statistic
    FROM cells GROUP BY ALL
)
SELECT cohort, feature, dof, reference_values, statistic,
    CASE WHEN dof = 0 OR statistic = 0 THEN 1
        WHEN statistic > 3 * dof + 200 THEN 1e-9
        ELSE greatest(1 - sum(exp(
            (dof / 2 + j) * ln(nullif(statistic, 0) / 2) - statistic / 2 - lgamma(dof / 2 + j + 1)
        )), 1e-9)
    END AS p_value
FROM tests, range(2000) AS terms(j)
GROUP BY cohort, feature, dof, reference_values, statistic
