WITH inputs AS (
    SELECT {'customerid': customerid, 'level': level} AS id, feature,
        CASE WHEN known IS NULL THEN 0
            WHEN level = 0 THEN known
            WHEN feature = 'revenue' THEN known * (1 + 0.25e0 * (level / 3))
            WHEN feature = 'recchrge' THEN known * (1 + 0.2e0 * (level / 3))
            WHEN feature = 'overage' THEN known * (1 + 0.3e0 * (level / 3))
            WHEN feature = 'mou' THEN greatest(known * (1 - 0.3e0 * (level / 3)), 0)
            WHEN feature = 'eqpdays' THEN greatest(known * (1 + 0.4e0 * (level / 3)), 0)
            WHEN feature = 'custcare' THEN round(known + 2 * (level / 3))
            ELSE known
        END AS value
    FROM (FROM ($_snapshot) UNPIVOT INCLUDE NULLS (
        known FOR feature IN (COLUMNS(* EXCLUDE (customerid, days_to_churn, churndep)))
    )), range(4) AS levels(level)
    WHERE feature = 'revenue' OR feature IN (SELECT unnest(nodes).feature FROM ($_classifier))
), scores AS (SELECT id.customerid, id.level, new_score FROM ($_tree_scores))
SELECT s.level::INT AS level, s.level / 3 AS severity, count(*) AS n, avg(s.new_score) AS mean_score,
    avg(s.new_score) - avg(base.new_score) AS mean_change, avg((s.new_score > 0.2)::INT) AS high_risk_share,
    count(*) FILTER (s.new_score > 0.2 AND base.new_score <= 0.2) AS newly_high_risk
FROM scores s JOIN scores base ON base.customerid = s.customerid AND base.level = 0 GROUP BY s.level
