WITH outcomes AS (
    SELECT {'deployment': s.deployment, 'window_start': window_start} AS grp, s.churn_score AS score, churn_90d AS label
    FROM ($_served) s JOIN ($label_backfill_merge) USING (event_id) WHERE s.churn_score IS NOT NULL
), labelled AS (FROM outcomes WHERE label IS NOT NULL)
SELECT grp.deployment, grp.window_start, sizes.n, coalesce(measured.n, 0) AS n_labelled, churn_rate, auroc, brier
FROM (SELECT grp, count(*) AS n FROM outcomes GROUP BY grp) sizes LEFT JOIN ($_quality) measured USING (grp)
