SELECT s[-1] AS reference_savings, s[1] AS final_savings, list_avg(s[1:2]) AS degraded_savings,
    reference_savings - final_savings AS monthly_erosion, 12 * monthly_erosion AS annual_erosion,
    reference_savings - degraded_savings AS monthly_loss, 12 * monthly_loss AS annual_loss,
    if(monthly_loss > 0, 2000 / monthly_loss, NULL) AS break_even_months,
    if(monthly_loss > 0, annual_loss - 2000, NULL) AS net_annual_gain, net_annual_gain / 2000 AS roi
FROM (SELECT list(monthly_savings ORDER BY cohort DESC) AS s FROM ($cohort_business_impact) HAVING count(*) > 0)
