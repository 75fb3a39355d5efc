SELECT cohort, feature, bin, lower_edge, upper_edge,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = 9 AND value = upper_edge)) AS bin_count,
    count(*) AS n,
    greatest(bin_count / n, 1e-6) AS share
FROM observed JOIN ($_bins) USING (feature)
GROUP BY cohort, feature, bin, lower_edge, upper_edge
