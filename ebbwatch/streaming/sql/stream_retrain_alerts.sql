SELECT cohort, score_psi, auroc, n_drifted_features,
    if(score_psi > 0.2, ['score_psi'], []) || if(auroc < 0.7, ['auroc'], [])
        || if(n_drifted_features > 2, ['features'], []) AS reasons
FROM ($cohort_monitoring_report) WHERE retrain_triggered
