SELECT feature, churndep, (row_number() OVER (class ORDER BY value))::INT AS value_no, value AS feature_value,
    count(*) AS n, n / sum(n) OVER class AS share
FROM ($_capped_snapshot_values)
WHERE feature IN (
    'retention_contact', 'retention_accept_rate', 'made_retention_call', 'outbound_ratio', 'unanswered_rate',
    'revenue_declining'
)
GROUP BY feature, churndep, value
WINDOW class AS (PARTITION BY feature, churndep)
QUALIFY count(*) OVER class <= 3
