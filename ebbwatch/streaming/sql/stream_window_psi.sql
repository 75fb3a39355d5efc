WITH windowed AS (SELECT 'all' AS deployment, window_start, churn_score FROM ($_served))
SELECT * EXCLUDE (deployment) FROM ($_window_psi)
