-- The ten bins of cohort 0 for each feature of `observed(cohort, feature, value)`.
WITH sorted AS (
    SELECT feature, list(value ORDER BY value) AS v, count(*) AS m FROM observed WHERE cohort = 0 GROUP BY 1
), edges AS (
    SELECT feature, i, (m - 1) * i // 10 + 1 AS low,
        v[low] + (v[least(low + 1, m)] - v[low]) * ((m - 1) * i % 10 / 10)
            + CASE i WHEN 0 THEN -1e-8 WHEN 10 THEN 1e-8 ELSE 0 END AS edge
    FROM sorted, range(11) AS deciles(i)
)
SELECT a.feature, a.i::INT AS bin, a.edge AS lower_edge, b.edge AS upper_edge
FROM edges a JOIN edges b ON a.feature = b.feature AND b.i = a.i + 1
