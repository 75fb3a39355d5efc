WITH scales AS (FROM ($_scales) WHERE is_current),
cuts AS (
    SELECT v[(len(v) - 1) // 3 + 1] AS first_cut, v[2 * (len(v) - 1) // 3 + 1] AS second_cut
    FROM (SELECT list(scale ORDER BY scale) AS v FROM scales)
)
SELECT CASE WHEN scale <= first_cut THEN 'High risk' WHEN scale <= second_cut THEN 'Medium risk' ELSE 'Low risk' END
        AS segment,
    t::INT AS t, count(*) AS n_customers, avg(exp(-pow(t / scale, shape))) AS mean_survival,
    avg(shape / scale * pow(t / scale, shape - 1)) AS mean_hazard
FROM scales, cuts, range(1, 731) AS days(t) GROUP BY ALL
