SELECT feature, count(*) AS n, corr(value, churndep) AS correlation,
    (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, feature))::INT AS correlation_rank
FROM ($_snapshot_values) WHERE feature != 'made_retention_call'
GROUP BY feature HAVING min(value) < max(value) AND min(churndep) < max(churndep)
QUALIFY correlation_rank <= 20
