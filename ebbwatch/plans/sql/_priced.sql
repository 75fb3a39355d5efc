-- Offers and savings at each threshold of `labelled(grp, score, label)`, and at the median.
WITH sorted AS (
    SELECT grp, list(score ORDER BY score) AS v, count(*) AS m FROM labelled GROUP BY grp
), percentiles AS (
    SELECT grp, p, (m - 1) * p // 100 + 1 AS low,
        v[low] + (v[least(low + 1, m)] - v[low]) * ((m - 1) * p % 100 / 100) AS value
    FROM sorted, unnest([1, 50, 99]) AS levels(p)
), bounds AS (
    SELECT grp, min(value) AS lo, max(value) FILTER (p = 50) AS middle, max(value) AS hi FROM percentiles GROUP BY grp
), thresholds AS (
    SELECT grp, lo + i * ((hi - lo) / 98) AS threshold, true AS is_candidate FROM bounds, range(98) AS steps(i)
    UNION SELECT grp, unnest([hi, 0.5e0]), true FROM bounds
    UNION SELECT grp, middle, false FROM bounds
), counts AS (
    SELECT grp, threshold, is_candidate, count(*) AS n, sum(label) AS p,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp
    FROM thresholds JOIN labelled USING (grp) GROUP BY ALL
)
SELECT *, tp / greatest(p, 1) AS recall, tp / greatest(tp + fp, 1) AS "precision", fp / greatest(n - p, 1) AS fp_rate,
    floor(5000 * (p / n)) AS churners,
    floor(churners * recall)::BIGINT AS churners_caught,
    floor(5000 * (1 - p / n) * fp_rate)::BIGINT AS wasted_offers,
    (1200 * churners_caught - 75 * (churners_caught + wasted_offers))::DOUBLE AS monthly_savings
FROM counts
