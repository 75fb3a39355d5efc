SELECT (row_number() OVER (ORDER BY churn_score DESC, score_id))::INT AS risk_rank, score_id, customerid, churn_score,
    CASE WHEN churn_score > 0.2 THEN 'High' WHEN churn_score > 0.12 THEN 'Medium' ELSE 'Low' END AS risk_band,
    months, revenue, mou, eqpdays, custcare, (retcalls > 0)::INT AS retention_contact,
    madecall AS made_retention_call, outbound_ratio, revenue_per_mou, drop_rate, custcare_rate
FROM ($_cohorts) WHERE cohort = 0 QUALIFY risk_rank <= 200
