WITH observed AS (FROM ($_cohort_values) WHERE feature IN ($_monitored, 'churn_score'))
SELECT cohort, feature, n, psi, status FROM ($_psi) WHERE cohort != 0
