-- One row per subscriber and stored or derived feature that has a value.
SELECT * FROM ($_snapshot)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customerid, days_to_churn, churndep))))
