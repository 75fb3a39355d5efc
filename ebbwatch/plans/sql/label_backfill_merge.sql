SELECT event_id, deployment, customerid, scored_at, churn_score, churned_at,
    CASE WHEN customerid IS NULL OR churned_at <= scored_at THEN NULL
        WHEN scored_at + INTERVAL 2160 HOURS > (SELECT max(scored_at) FROM score_feed) THEN NULL
        WHEN churned_at <= scored_at + INTERVAL 2160 HOURS THEN 1
        ELSE 0
    END AS churn_90d
FROM ($_served) LEFT JOIN ($_departures) USING (customerid)
