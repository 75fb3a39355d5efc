-- The subscribers with NaN as null, their labels and all derived features.
SELECT *,
    revenue / nullif(mou + 1, 0) AS revenue_per_mou,
    dropvce / nullif(peakvce + offpeakvce + 1, 0) AS drop_rate,
    custcare / nullif(months + 1, 0) AS custcare_rate,
    eqpdays / nullif(months * 30 + 1, 0) AS eqp_age_ratio,
    changem / nullif(mou + 1, 0) AS mou_trend,
    overage / nullif(recchrge + 1, 0) AS overage_rate,
    (retcalls > 0)::DOUBLE AS retention_contact,
    retaccpt / nullif(retcalls + 1, 0) AS retention_accept_rate,
    madecall AS made_retention_call,
    outcalls / nullif(incalls + 1, 0) AS outbound_ratio,
    unansvce / nullif(peakvce + offpeakvce + 1, 0) AS unanswered_rate,
    (changer < 0)::DOUBLE AS revenue_declining,
    abs(changer) AS revenue_change_mag,
    (adj_credit != 0)::DOUBLE AS has_credit_adjustment
FROM (
    SELECT customerid, days_to_churn,
        coalesce(lower(trim(churndep, ' ')) IN ('yes', 'true', '1'), false)::INT AS churndep,
        list_filter([COLUMNS([
            'revenue', 'mou', 'recchrge', 'directas', 'overage', 'roam', 'changem', 'changer',
            'dropvce', 'blckvce', 'unansvce', 'dropblk', 'callfwdv', 'callwait', 'threeway', 'mourec',
            'outcalls', 'incalls', 'peakvce', 'offpeakvce', 'custcare', 'retcalls', 'retaccpt',
            'madecall', 'months', 'uniqsubs', 'actvsubs', 'eqpdays', 'phones', 'models', 'age1',
            'age2', 'income', 'refs', 'adj_credit', 'lor'
        ])::DOUBLE], lambda amount: NOT isnan(amount))[1] AS '\0'
    FROM subscribers
)
