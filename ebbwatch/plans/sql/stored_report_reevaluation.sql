SELECT cohort, score_psi, auroc, n_drifted_features, retrain_triggered AS was_triggered,
    CASE WHEN score_psi < 0.1 THEN 'stable' WHEN score_psi < 0.15 THEN 'warning' ELSE 'retrain' END AS score_status,
    score_psi > 0.15 OR coalesce(auroc < 0.75, false) OR n_drifted_features > 2 AS retrain_triggered
FROM ($cohort_monitoring_report)
