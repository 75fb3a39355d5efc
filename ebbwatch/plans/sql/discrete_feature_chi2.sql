WITH observed AS (
    FROM ($_cohort_values) WHERE feature IN ('custcare', 'retcalls', 'uniqsubs', 'income', 'madecall')
)
SELECT cohort, feature, dof, statistic, p_value, psi, p_value < 0.05 AND psi > 0.1 AS drifted
FROM ($_chi_squared) JOIN ($_psi) USING (cohort, feature)
