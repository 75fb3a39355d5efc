WITH labelled AS ($_by_model),
sorted AS (SELECT grp, list(score ORDER BY score) AS v, count(*) AS m FROM labelled GROUP BY grp),
bounds AS (
    SELECT grp, min(value) AS lo, max(value) AS hi
    FROM (
        SELECT grp, (m - 1) * p // 100 + 1 AS low,
            v[low] + (v[least(low + 1, m)] - v[low]) * ((m - 1) * p % 100 / 100) AS value
        FROM sorted, unnest([1, 99]) AS levels(p)
    )
    GROUP BY grp
), thresholds AS (
    SELECT grp, lo + i * ((hi - lo) / 99) AS threshold FROM bounds, range(99) AS steps(i)
    UNION SELECT grp, unnest([hi, 0.5e0]) FROM bounds
), costs AS (
    SELECT grp, threshold,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp,
        count(*) FILTER (score < threshold AND label = 1) AS fn,
        10 * fn / greatest(sum(label), 1) + fp / greatest(sum(1 - label), 1) AS cost
    FROM thresholds JOIN labelled USING (grp) GROUP BY grp, threshold
), decisions AS (
    SELECT grp, max(2 * tp / greatest(2 * tp + fp + fn, 1)) FILTER (threshold = 0.5) AS f1,
        first(threshold ORDER BY cost, threshold) AS optimal_threshold, min(cost) AS optimal_cost
    FROM costs GROUP BY grp
)
SELECT grp AS model, n, positives, auroc, auprc, squared_error AS brier, f1, optimal_threshold, optimal_cost
FROM ($_quality) JOIN decisions USING (grp)
