-- Quality per group of `labelled(grp, score, label)`; the AUROC is the Mann-Whitney rank sum.
SELECT grp, count(*) AS n, sum(label)::BIGINT AS positives, avg(label) AS churn_rate, avg(score) AS mean_score,
    avg(pow(score - label, 2)) AS squared_error,
    positives BETWEEN 1 AND n - 1 AS both_classes,
    if(both_classes, (sum(label * midrank) - positives * (positives + 1) / 2) / (positives * (n - positives)), NULL)
        AS auroc,
    if(both_classes, sum(label * precision_here) / positives, NULL) AS auprc,
    if(both_classes, squared_error, NULL) AS brier
FROM (
    SELECT *,
        (rank() OVER ascending + count(*) OVER ascending) / 2 AS midrank,
        avg(label) OVER (PARTITION BY grp ORDER BY score DESC) AS precision_here
    FROM labelled WINDOW ascending AS (PARTITION BY grp ORDER BY score)
)
GROUP BY grp
