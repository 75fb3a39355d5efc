WITH present AS (
    FROM ($_cohort_values)
    WHERE known IS NOT NULL AND feature IN ('revenue', 'mou', 'eqpdays', 'custcare', 'overage', 'revenue_per_mou')
), caps AS (
    SELECT feature, cohort, (m - 1) * 98 // 100 + 1 AS low,
        v[low] + (v[least(low + 1, m)] - v[low]) * ((m - 1) * 98 % 100 / 100) AS cap
    FROM (SELECT feature, cohort, list(value ORDER BY value) AS v, count(*) AS m FROM present GROUP BY ALL)
), grouped AS (
    SELECT feature, cohort AS grp, 35 AS bins, least(value, cap) AS value FROM present JOIN caps USING (feature, cohort)
)
SELECT * RENAME (grp AS cohort) FROM ($_histogram)
