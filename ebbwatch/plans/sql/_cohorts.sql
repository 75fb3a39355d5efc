-- The scored rows with NaN as null and the derived features that they can supply.
SELECT *,
    revenue / nullif(mou + 1, 0) AS revenue_per_mou,
    custcare / nullif(months + 1e0, 0) AS custcare_rate,
    eqpdays / nullif(months * 30e0 + 1, 0) AS eqp_age_ratio,
    dropvce / nullif(peakvce + offpeakvce + 1, 0) AS drop_rate,
    overage / nullif(recchrge + 1, 0) AS overage_rate,
    outcalls / nullif(incalls + 1, 0) AS outbound_ratio
FROM (
    SELECT score_id, customerid, cohort, scored_at, area, churn_score, baseline_score, churn_90d,
        months, eqpdays, custcare, retcalls, uniqsubs, income, madecall,
        list_filter(
            [COLUMNS([
                'revenue', 'mou', 'recchrge', 'overage', 'changem', 'dropvce', 'peakvce', 'offpeakvce',
                'outcalls', 'incalls'
            ])],
            lambda amount: NOT isnan(amount)
        )[1] AS '\0'
    FROM scored_cohorts
)
