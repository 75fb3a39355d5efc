WITH population AS (
    FROM ($_cohort_values) WHERE cohort = 0 AND feature IN (
        'months', 'revenue', 'mou', 'eqpdays', 'custcare', 'revenue_per_mou', 'drop_rate', 'custcare_rate'
    )
)
SELECT risk_rank, feature, own.score_id, customerid, own.known AS feature_value,
    median(other.known) AS population_median,
    100 * sum((other.known <= own.known)::INT) / count(other.known) AS percentile,
    CASE WHEN percentile > 75 THEN 'High' WHEN percentile < 25 THEN 'Low' WHEN percentile >= 25 THEN 'Normal' END
        AS flag
FROM ($top_risk_customers) JOIN population own USING (score_id) JOIN population other USING (feature)
GROUP BY risk_rank, feature, own.score_id, customerid, own.known
