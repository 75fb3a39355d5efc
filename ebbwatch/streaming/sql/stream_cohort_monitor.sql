SELECT cohort, DATE '2024-01-01' + 30 * cohort AS cohort_date, r.n, r.mean_score, p50, p90, score_psi, score_status,
    auroc, n_drifted_features, retrain_triggered
FROM ($cohort_monitoring_report) r JOIN ($score_percentiles) USING (cohort)
