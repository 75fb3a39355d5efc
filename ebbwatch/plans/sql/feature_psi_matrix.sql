WITH observed AS (FROM ($_cohort_values) WHERE feature IN ($_monitored))
SELECT * FROM (SELECT cohort, feature, psi FROM ($_psi)) PIVOT (max(psi) FOR feature IN ($_monitored))
