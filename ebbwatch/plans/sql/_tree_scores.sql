-- The current classifier's scores for `inputs(id, feature, value)`, walking every tree to its leaf.
WITH RECURSIVE nodes AS (
    SELECT unnest(nodes, recursive := true) FROM ($_classifier)
), walk(id, tree, node) AS (
    SELECT id, tree, node FROM (SELECT DISTINCT id FROM inputs), nodes WHERE node = 1
    UNION ALL
    SELECT id, tree, 2 * node + (value >= threshold)::INT
    FROM walk JOIN nodes USING (tree, node) JOIN inputs USING (id, feature)
)
SELECT id, model_version, 1 / (1 + exp(-(base_margin + leaves))) AS new_raw_score,
    1 / (1 + exp(-(platt_a * new_raw_score + platt_b))) AS new_score
FROM (SELECT id, sum(leaf ORDER BY tree) AS leaves FROM walk JOIN nodes USING (tree, node) GROUP BY id),
    (SELECT model_version, base_margin, platt_a, platt_b FROM ($_classifier))
