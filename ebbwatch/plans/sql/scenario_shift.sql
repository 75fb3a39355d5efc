SELECT * EXCLUDE (months), revenue / nullif(mou + 1, 0) AS revenue_per_mou,
    custcare / nullif(months + 1, 0) AS custcare_rate, eqpdays / nullif(months * 30 + 1, 0) AS eqp_age_ratio,
    overage / nullif(recchrge + 1, 0) AS overage_rate
FROM (
    SELECT score_id, cohort, s AS severity, revenue * (1 + 0.25e0 * s) AS revenue,
        recchrge * (1 + 0.2e0 * s) AS recchrge, overage * (1 + 0.3e0 * s) AS overage,
        if(s > 0 AND mou < 0, 0, mou * (1 - 0.3e0 * s)) AS mou,
        if(s > 0 AND eqpdays < 0, 0, eqpdays * (1 + 0.4e0 * s)) AS eqpdays,
        round_even(custcare + 2 * s, 0) AS custcare, months::DOUBLE AS months
    FROM (SELECT *, greatest(cohort - 2, 0) / greatest(max(cohort) OVER () - 2, 1) AS s FROM ($_cohorts))
)
