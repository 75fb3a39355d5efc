'revenue', 'mou', 'eqpdays', 'custcare', 'overage',
'revenue_per_mou', 'custcare_rate', 'eqp_age_ratio', 'drop_rate', 'overage_rate'
