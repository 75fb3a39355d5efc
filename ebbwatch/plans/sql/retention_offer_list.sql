WITH labelled AS ($_pooled),
latest AS (
    FROM scored_cohorts WHERE cohort = (SELECT max(cohort) FROM scored_cohorts)
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT customerid, score_id, cohort, churn_score, threshold FROM latest
JOIN ($_best_threshold) ON churn_score >= threshold
