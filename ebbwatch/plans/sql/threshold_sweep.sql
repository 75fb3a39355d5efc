WITH labelled AS ($_pooled)
SELECT (row_number() OVER (ORDER BY threshold))::INT AS step, threshold, "precision", recall,
    2 * "precision" * recall / greatest("precision" + recall, 1e-9) AS f1, fp_rate,
    75 * (churners_caught + wasted_offers) + 1200 * (churners - churners_caught) AS monthly_cost,
    monthly_savings, churners_caught, wasted_offers, churners_caught + wasted_offers AS total_offers
FROM ($_priced) WHERE is_candidate
