WITH windowed AS ($_served)
SELECT deployment, window_start, n, score_psi, score_psi > 0.2 AS triggered,
    (count(*) FILTER (triggered) OVER so_far)::INT AS triggers_so_far,
    min(window_start) FILTER (triggered) OVER so_far AS first_trigger
FROM ($_window_psi) WINDOW so_far AS (PARTITION BY deployment ORDER BY window_start)
