-- PSI against cohort 0 for each cohort and feature of `observed(cohort, feature, value)`.
WITH shares AS ($_bin_shares)
SELECT a.cohort, a.feature, a.n, e.n AS n_reference,
    sum((a.share - e.share) * ln(a.share / e.share) ORDER BY a.bin) AS psi,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.2 THEN 'warning' ELSE 'retrain' END AS status
FROM shares a JOIN shares e ON e.cohort = 0 AND a.feature = e.feature AND a.bin = e.bin
GROUP BY a.cohort, a.feature, a.n, e.n
