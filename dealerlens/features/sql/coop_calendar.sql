-- Co-op claims with their date replaced by calendar year and month.
SELECT co_op_id, dealer_id, co_op_amount,
       CAST(year(co_op_date) AS INTEGER) AS co_op_year,
       CAST(month(co_op_date) AS INTEGER) AS co_op_month
FROM co_op_data
