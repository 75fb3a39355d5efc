SELECT score_id, s.customerid, scored_at, new_score,
    CASE WHEN new_score > 0.2 THEN 'High' WHEN new_score > 0.12 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM scored_cohorts s JOIN ($cohort_batch_scoring) USING (score_id)
