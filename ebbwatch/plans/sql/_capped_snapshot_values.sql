-- The subscribers' values, capped at each feature's interpolated 99th percentile.
WITH known AS ($_snapshot_values),
caps AS (
    SELECT feature, (m - 1) * 99 // 100 + 1 AS low,
        v[low] + (v[least(low + 1, m)] - v[low]) * ((m - 1) * 99 % 100 / 100) AS cap
    FROM (SELECT feature, list(value ORDER BY value) AS v, count(*) AS m FROM known GROUP BY feature)
)
SELECT customerid, churndep, feature, least(value, cap) + 0 AS value FROM known JOIN caps USING (feature)
