WITH labelled AS ($_pooled)
SELECT ltv, offer_cost, threshold AS optimal_threshold, saved::DOUBLE AS monthly_savings
FROM (
    SELECT *, ltv * churners_caught - offer_cost * (churners_caught + wasted_offers) AS saved
    FROM ($_priced), unnest([600, 800, 1000, 1200, 1500, 2000]) AS a(ltv),
        unnest([30, 50, 75, 100, 150]) AS b(offer_cost)
    WHERE is_candidate
)
QUALIFY row_number() OVER (PARTITION BY ltv, offer_cost ORDER BY saved DESC, threshold) = 1
