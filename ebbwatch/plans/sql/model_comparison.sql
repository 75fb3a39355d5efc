WITH labelled AS (
    SELECT {'cohort': cohort, 'model': model} AS grp, score, churn_90d AS label
    FROM scored_cohorts UNPIVOT (score FOR model IN (churn_score, baseline_score)) WHERE churn_90d IS NOT NULL
), measured AS (SELECT grp.cohort, grp.model, * FROM ($_quality) WHERE both_classes)
SELECT cohort, m.n, m.auroc, m.auprc, m.brier,
    b.auroc AS baseline_auroc, b.auprc AS baseline_auprc, b.brier AS baseline_brier,
    m.auroc - b.auroc AS auroc_lift, m.auprc - b.auprc AS auprc_lift, b.brier - m.brier AS brier_gain
FROM measured m JOIN measured b USING (cohort) WHERE m.model = 'churn_score' AND b.model = 'baseline_score'
