-- When each customer left, according to their latest notice.
SELECT customerid, churned_at FROM churn_notices
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY reported_at DESC, notice_id DESC) = 1
