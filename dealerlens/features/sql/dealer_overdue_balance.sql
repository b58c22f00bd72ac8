-- One row per invoice, its first payment if any; then what was open at the start of the reporting date.
WITH invoices AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY payment_date ASC NULLS LAST) AS place
    FROM billing_data
), overdue AS (
    SELECT *, payment_due_date <= DATE '${as_of}' - INTERVAL 31 DAY AS late
    FROM invoices
    WHERE place = 1 AND dealer_id IS NOT NULL AND payment_due_date < DATE '${as_of}'
      AND (payment_date IS NULL OR payment_date >= TIMESTAMP '${as_of} 00:00:00')
)
SELECT dealer_id, count(*) AS overdue_invoices,
       coalesce(sum(invoice_amount), 0) AS overdue_amount,
       coalesce(sum(invoice_amount) FILTER (WHERE late), 0) AS late_amount,
       min(payment_due_date) AS oldest_due_date,
       date_diff('day', min(payment_due_date), DATE '${as_of}') AS days_overdue
FROM overdue
GROUP BY dealer_id
