WITH capped AS (
    FROM (SELECT customerid, feature, value FROM ($_capped_snapshot_values))
    PIVOT (max(value) FOR feature IN ('eqpdays', 'custcare', 'overage', 'months'))
)
SELECT customerid, CASE WHEN mou < 0 THEN 0 WHEN mou > 2000 THEN 2000 ELSE mou END AS mou,
    CASE WHEN revenue < 0 THEN 0 WHEN revenue > 200 THEN 200 ELSE revenue END AS revenue,
    capped.eqpdays, capped.custcare, capped.overage, capped.months
FROM ($_snapshot) LEFT JOIN capped USING (customerid)
