-- Per dealer and calendar month of the claim: claims, net amount (reversals netted) and reversals.
SELECT dealer_id,
       CAST(year(co_op_date) AS INTEGER) AS co_op_year,
       CAST(month(co_op_date) AS INTEGER) AS co_op_month,
       COUNT(*) AS claims,
       CAST(SUM(co_op_amount) AS DECIMAL(18, 2)) AS net_amount,
       COUNT(*) FILTER (WHERE co_op_amount < 0) AS reversals
FROM co_op_data
WHERE dealer_id IS NOT NULL
GROUP BY dealer_id, year(co_op_date), month(co_op_date)
