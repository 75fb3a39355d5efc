SELECT feature, median(value) FILTER (churndep = 0) AS median_stayed,
    median(value) FILTER (churndep = 1) AS median_churned,
    median_churned / nullif(median_stayed, 0) AS ratio
FROM unnest([
    'mou', 'revenue', 'eqpdays', 'retention_contact', 'retention_accept_rate', 'made_retention_call',
    'outbound_ratio', 'unanswered_rate', 'revenue_declining'
]) AS wanted(feature)
LEFT JOIN ($_snapshot_values) USING (feature)
GROUP BY feature
