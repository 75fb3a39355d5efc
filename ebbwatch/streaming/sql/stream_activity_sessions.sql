WITH marked AS (
    SELECT *,
        started_at > lag(started_at) OVER (PARTITION BY customerid ORDER BY started_at) + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT ON (event_id) * FROM usage_events WHERE customerid IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerid ORDER BY started_at) AS session_no FROM marked
)
SELECT customerid, min(started_at) AS session_start, max(started_at) AS last_event_at, count(*) AS n_events,
    coalesce(sum(duration_s), 0)::BIGINT AS total_seconds, coalesce(sum(charge_cents), 0)::BIGINT AS total_cents
FROM numbered GROUP BY customerid, session_no
