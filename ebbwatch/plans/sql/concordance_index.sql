WITH scales AS ($_scales),
pairs AS (
    SELECT model_version, count(*) AS k, avg((sign(late.scale - early.scale) + 1) / 2) AS concordance
    FROM scales early JOIN scales late USING (model_version)
    WHERE early.event = 1 AND (early.duration < late.duration OR early.duration = late.duration AND late.event = 0)
    GROUP BY model_version
)
SELECT model_version, coalesce(k, 0) AS comparable_pairs, concordance
FROM survival_models LEFT JOIN pairs USING (model_version)
