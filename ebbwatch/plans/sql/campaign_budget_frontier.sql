WITH ranked AS (
    SELECT row_number() OVER best_first AS k, sum(churn_90d) OVER best_first AS hits
    FROM scored_cohorts WHERE churn_90d IS NOT NULL WINDOW best_first AS (ORDER BY churn_score DESC, score_id)
), campaigns AS (
    SELECT *, 3750 + step * 371250 / 79 AS budget, (3750 * 79 + step * 371250) // (79 * 75) AS offers,
        if(scaling = 'population', offers * n // 5000, least(offers, n)) AS k
    FROM (SELECT max(k) AS n, max(hits) AS p FROM ranked HAVING count(*) > 0),
        range(80) AS a(step), unnest(['population', 'sample']) AS b(scaling)
)
SELECT scaling, step::INT AS step, budget, tp / greatest(p, 1) AS recall, tp / greatest(k, 1) AS "precision",
    k * 5000 // n AS contacts, tp * 5000 // n AS caught, (k - tp) * 5000 // n AS wasted,
    greatest(1200 * caught - 75 * (caught + wasted), 0)::DOUBLE AS savings,
    row_number() OVER (PARTITION BY scaling ORDER BY abs(budget - 50000), step) = 1 AS is_planned,
    row_number() OVER (PARTITION BY scaling ORDER BY savings DESC, step) = 1 AS is_best
FROM (SELECT *, coalesce(hits, 0)::BIGINT AS tp FROM campaigns LEFT JOIN ranked USING (k))
