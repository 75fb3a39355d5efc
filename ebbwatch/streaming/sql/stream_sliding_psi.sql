WITH windowed AS (
    SELECT deployment, churn_score,
        to_timestamp(1704067200 + 432000 * (floor((epoch(scored_at) - 1704067200) / 432000) - back)) AS window_start
    FROM (SELECT DISTINCT * FROM score_feed), range(6) AS slides(back)
)
SELECT *, window_start + INTERVAL 1800 HOURS <= max(window_start) OVER () AS is_closed FROM ($_window_psi)
