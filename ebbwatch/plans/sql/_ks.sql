WITH gaps AS (
    SELECT *, abs(sum(a) OVER ascending / n - sum(b) OVER ascending / m) AS gap
    FROM ($_value_counts)
    WINDOW ascending AS (PARTITION BY cohort, feature ORDER BY value)
), distances AS (
    SELECT cohort, feature, max(gap) AS statistic, sqrt(n * m / (n + m)) AS r,
        count(*) FILTER (b > 0) AS reference_values
    FROM gaps GROUP BY cohort, feature, n, m
)
SELECT cohort, feature, statistic, reference_values,
    CASE WHEN scaled < 0.2 THEN 1
        ELSE least(greatest(2 * sum(pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled)), 1e-9), 1)
    END AS p_value
FROM (SELECT *, statistic * (r + 0.12 + 0.11 / r) AS scaled FROM distances), range(1, 101) AS terms(k)
GROUP BY cohort, feature, statistic, reference_values, scaled
