WITH grouped AS (
    SELECT feature, churndep AS grp, 40 AS bins, value FROM ($_capped_snapshot_values)
    WHERE feature IN ('mou', 'revenue', 'eqpdays', 'custcare', 'overage', 'months', 'revenue_per_mou', 'drop_rate')
)
SELECT * RENAME (grp AS churndep) FROM ($_histogram)
