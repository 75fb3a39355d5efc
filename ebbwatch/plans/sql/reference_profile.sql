WITH observed AS (FROM ($_cohort_values) WHERE cohort = 0 AND feature IN ($_monitored, 'churn_score'))
SELECT feature, bin, lower_edge, upper_edge, bin_count, n, share AS expected_share FROM ($_bin_shares)
