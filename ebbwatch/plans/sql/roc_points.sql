WITH labelled AS ($_by_model),
corners AS (
    SELECT * FROM ($_curve) WHERE positives > 0 AND negatives > 0
    WINDOW descending AS (PARTITION BY grp ORDER BY score DESC)
    QUALIFY row_number() OVER descending = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER descending
)
SELECT grp AS model, row_number() OVER (PARTITION BY grp ORDER BY score DESC) AS point_no, score AS threshold,
    tp, fp, tp / positives AS tpr, fp / negatives AS fpr
FROM corners
UNION SELECT grp, 0, NULL, 0, 0, 0, 0 FROM corners
