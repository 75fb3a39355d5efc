-- Equal bins per group of `grouped(feature, grp, bins, value)`.
WITH spans AS (
    SELECT feature, grp, bins, count(*) AS size, if(min(value) = max(value), 0.5, 0) AS padding,
        min(value) - padding AS lo, max(value) + padding AS hi
    FROM grouped GROUP BY feature, grp, bins
), counts AS (
    SELECT feature, grp, least(floor((value - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS k
    FROM grouped JOIN spans USING (feature, grp, bins) GROUP BY ALL
)
SELECT feature, grp, bin, lo + bin * ((hi - lo) / bins) AS bin_start, (hi - lo) / bins AS bin_width,
    coalesce(k, 0) AS n, n / (size * bin_width) AS density
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans) LEFT JOIN counts USING (feature, grp, bin)
