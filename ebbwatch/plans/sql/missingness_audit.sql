WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (days_to_churn))::VARCHAR FROM subscribers)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_missing, 100 * n_missing / (SELECT count(*) FROM subscribers) AS pct_missing,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank
FROM cells JOIN (DESCRIBE subscribers) USING (column_name)
WHERE text IS NULL OR column_type = 'DOUBLE' AND text LIKE '%nan'
GROUP BY column_name
