WITH inputs AS (SELECT score_id AS id, feature, value FROM ($_cohort_values))
SELECT score_id, customerid, cohort, model_version, new_raw_score, new_score, (new_score >= 0.5)::INT AS predicted_churn
FROM scored_cohorts JOIN ($_tree_scores) ON id = score_id
