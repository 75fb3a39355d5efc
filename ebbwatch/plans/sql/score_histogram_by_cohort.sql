WITH grouped AS (
    SELECT 'score' AS feature, cohort AS grp, 50 AS bins, least(greatest(churn_score, 0), 1) AS value
    FROM scored_cohorts
)
SELECT * EXCLUDE (feature) RENAME (grp AS cohort) FROM ($_histogram)
