WITH records AS (
    SELECT DISTINCT ON (event_id) customerid, duration_s, charge_cents,
        lower(trim(kind, ' ')) AS kind, lower(trim(outcome, ' ')) AS outcome,
        floor((epoch(started_at) - 1704067200) / 86400)::INT AS day, (floor(day / 30) + 1)::INT AS cohort
    FROM usage_events WHERE customerid IS NOT NULL
), totals AS (
    SELECT customerid, cohort, count(*) AS n_events,
        coalesce(sum(duration_s), 0) / 60 AS mou, coalesce(sum(charge_cents), 0) / 100 AS revenue,
        count(*) FILTER (kind = 'outbound') AS outcalls, count(*) FILTER (kind = 'inbound') AS incalls,
        count(*) FILTER (kind = 'care') AS custcare, count(*) FILTER (kind = 'retention') AS retcalls,
        count(*) FILTER (outcome = 'dropped') AS dropvce, count(*) FILTER (outcome = 'blocked') AS blckvce,
        count(*) FILTER (outcome = 'unanswered') AS unansvce, 30 * cohort - max(day) AS recency_days
    FROM records GROUP BY customerid, cohort
)
SELECT now.* EXCLUDE (recency_days), now.mou - previous.mou AS changem, now.revenue - previous.revenue AS changer,
    now.recency_days
FROM totals now LEFT JOIN totals previous ON previous.customerid = now.customerid AND previous.cohort = now.cohort - 1
