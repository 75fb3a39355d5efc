SELECT event_id, notice_id, e.customerid, scored_at, churn_score, churned_at,
    ceil((epoch_us(churned_at) - epoch_us(scored_at)) / 86400e6)::INT AS days_to_churn
FROM (SELECT DISTINCT * FROM score_feed) e
LEFT JOIN (SELECT DISTINCT * FROM churn_notices) c
    ON c.customerid = e.customerid AND churned_at > scored_at AND churned_at <= scored_at + INTERVAL 2160 HOURS
