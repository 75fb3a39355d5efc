WITH labelled AS ($_by_cohort),
drift AS (
    SELECT cohort, (count(*) FILTER (drifted))::INT AS n_drifted_features,
        coalesce(string_agg(feature, ', ' ORDER BY psi_rank) FILTER (drifted), '') AS drifted_features
    FROM ($feature_drift_table) GROUP BY cohort
), means AS (SELECT cohort, avg(churn_score) AS mean_score FROM scored_cohorts GROUP BY cohort)
SELECT cohort, s.n, churn_rate, means.mean_score, score_psi, score_status, auroc, auprc, brier,
    n_drifted_features, drifted_features,
    score_psi > 0.2 OR coalesce(auroc < 0.7, false) OR n_drifted_features > 2 AS retrain_triggered
FROM ($score_psi) s JOIN means USING (cohort) JOIN drift USING (cohort) LEFT JOIN ($_quality) ON grp = cohort
