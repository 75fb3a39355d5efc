WITH labelled AS ($_by_model), points AS (FROM ($_curve) WHERE positives > 0)
SELECT grp AS model, row_number() OVER (PARTITION BY grp ORDER BY score) AS point_no, score AS threshold,
    tp / (tp + fp) AS "precision", tp / positives AS recall
FROM points
UNION ALL SELECT grp, count(*) + 1, NULL, 1, 0 FROM points GROUP BY grp
