-- For each cohort, feature and value that it or cohort 0 has: both counts and both sizes.
WITH counts AS (SELECT cohort, feature, value, count(*) AS k FROM observed GROUP BY ALL)
SELECT pair.cohort, feature, value,
    coalesce(sum(k) FILTER (counts.cohort = pair.cohort), 0)::DOUBLE AS a,
    coalesce(sum(k) FILTER (counts.cohort = 0), 0)::DOUBLE AS b,
    sum(a) OVER (PARTITION BY pair.cohort, feature) AS n,
    sum(b) OVER (PARTITION BY pair.cohort, feature) AS m
FROM (SELECT DISTINCT cohort FROM observed) pair JOIN counts ON counts.cohort IN (0, pair.cohort)
GROUP BY pair.cohort, feature, value
QUALIFY m > 0
