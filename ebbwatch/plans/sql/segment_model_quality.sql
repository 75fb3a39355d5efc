WITH labelled AS (
    SELECT {'dimension': dimension, 'segment': coalesce(segment, 'unknown')} AS grp, score, label
    FROM (
        SELECT churn_score AS score, churn_90d AS label, s.crclscod, s.prizm_social_one, s.area
        FROM scored_cohorts LEFT JOIN subscribers s USING (customerid) WHERE churn_90d IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (crclscod, prizm_social_one, area))
)
SELECT grp.dimension, grp.segment, n, churn_rate, mean_score, auroc, brier FROM ($_quality)
