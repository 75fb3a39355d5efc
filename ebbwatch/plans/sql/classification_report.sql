WITH classes AS (
    SELECT grp AS model, class::VARCHAR AS row_name, count(*) FILTER (label = class) AS support,
        count(*) FILTER (label = class AND predicted = class) AS hits,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(support, 1) AS r,
        if(p + r > 0, 2 * p * r / (p + r), 0) AS f1, avg((label = predicted)::INT) AS accuracy
    FROM (SELECT *, (score >= 0.5)::INT AS predicted FROM ($_by_model)), range(2) AS labels(class)
    GROUP BY grp, class
)
SELECT model, row_name, p AS "precision", r AS recall, f1, support, accuracy FROM classes
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model
