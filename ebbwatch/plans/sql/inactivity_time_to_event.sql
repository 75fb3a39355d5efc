WITH activity AS (
    SELECT DISTINCT customerid, floor((epoch(started_at) - 1704067200) / 86400)::INT AS day
    FROM usage_events WHERE customerid IS NOT NULL
), gaps AS (
    SELECT *, max(day) OVER () AS last_day,
        coalesce(lead(day) OVER (PARTITION BY customerid ORDER BY day), last_day) - day AS silence
    FROM activity
), outcomes AS (
    SELECT cohort::INT AS cohort, customerid, last_day - 30 * cohort AS follow_up,
        min(day) FILTER (silence > 30) + 30 - 30 * cohort AS days
    FROM gaps, range(6) AS cohorts(cohort)
    WHERE day > 30 * cohort - 30 AND 30 * cohort <= last_day
    GROUP BY cohort, customerid, last_day HAVING min(day) <= 30 * cohort
)
SELECT cohort, customerid, DATE '2024-01-01' + 30 * cohort AS snapshot_date,
    coalesce(days, follow_up)::INT AS days_to_churn,
    (days IS NOT NULL)::INT AS event_observed,
    if(days <= 30, 1, 0) AS churn_30d, if(days <= 60, 1, 0) AS churn_60d,
    if(days <= 90, 1, 0) AS churn_90d, if(days <= 180, 1, 0) AS churn_180d
FROM outcomes
