WITH observed AS (
    FROM ($_cohort_values) WHERE feature IN (
        'months', 'revenue', 'mou', 'recchrge', 'overage', 'changem', 'eqpdays', 'dropvce', 'peakvce',
        'offpeakvce', 'outcalls', 'incalls', 'churn_score'
    )
)
SELECT cohort, feature, statistic, p_value FROM ($_ks)
