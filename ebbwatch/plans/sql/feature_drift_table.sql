WITH observed AS (FROM ($_cohort_values) WHERE feature IN ($_monitored)),
chosen AS (
    SELECT cohort, feature, 'ks' AS test, statistic, p_value FROM ($_ks) WHERE reference_values > 10
    UNION ALL
    SELECT cohort, feature, 'chi2', statistic, p_value FROM ($_chi_squared) WHERE reference_values <= 10
)
SELECT chosen.*, psi, p_value < 0.05 AND psi > 0.1 AS drifted,
    (row_number() OVER (PARTITION BY cohort ORDER BY round(psi, 12) DESC, feature))::INT AS psi_rank,
    psi_rank <= 5 AS top_five
FROM chosen JOIN ($_psi) USING (cohort, feature)
