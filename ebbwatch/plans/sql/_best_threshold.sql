SELECT * FROM ($_priced) WHERE is_candidate
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY monthly_savings DESC, threshold) = 1
