-- One row per scored row and feature: `known` is null where it is missing, `value` is 0 there.
SELECT score_id, cohort, feature, known, coalesce(known, 0) + 0 AS value
FROM (
    SELECT score_id, cohort,
        COLUMNS(* EXCLUDE (score_id, customerid, cohort, scored_at, area, baseline_score, churn_90d))::DOUBLE
    FROM ($_cohorts)
) UNPIVOT INCLUDE NULLS (known FOR feature IN (COLUMNS(* EXCLUDE (score_id, cohort))))
