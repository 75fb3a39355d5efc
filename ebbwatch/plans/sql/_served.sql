-- Each served event once, with the start of its 30-day window.
SELECT DISTINCT *, to_timestamp(1704067200 + 2592000 * floor((epoch(scored_at) - 1704067200) / 2592000)) AS window_start
FROM score_feed
