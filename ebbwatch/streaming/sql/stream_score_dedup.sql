SELECT DISTINCT *, received_at > scored_at + INTERVAL 24 HOURS AS is_late FROM score_feed
