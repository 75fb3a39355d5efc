-- Counts at and above each distinct score of `labelled(grp, score, label)`.
SELECT grp, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg,
    (sum(pos) OVER (PARTITION BY grp ORDER BY score DESC))::BIGINT AS tp,
    (sum(neg) OVER (PARTITION BY grp ORDER BY score DESC))::BIGINT AS fp,
    (sum(pos) OVER (PARTITION BY grp))::BIGINT AS positives,
    (sum(neg) OVER (PARTITION BY grp))::BIGINT AS negatives
FROM labelled GROUP BY grp, score
