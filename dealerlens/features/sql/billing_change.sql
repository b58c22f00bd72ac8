-- Per invoice: amount minus the dealer's previous invoice amount in invoice order.
WITH ordered AS (
    SELECT *,
           ROW_NUMBER() OVER w AS pos,
           LAG(invoice_amount) OVER w AS prev_amount
    FROM billing_data
    WHERE dealer_id IS NOT NULL
    WINDOW w AS (PARTITION BY dealer_id
                 ORDER BY invoice_date ASC NULLS LAST, invoice_no ASC, payment_date ASC NULLS FIRST)
),
moves AS (
    SELECT invoice_no, dealer_id, invoice_amount, invoice_date, payment_due_date, payment_date, pos,
           CAST(CASE WHEN pos = 1 THEN 0 ELSE COALESCE(invoice_amount - prev_amount, 0) END
                AS DECIMAL(13, 2)) AS change
    FROM ordered
    UNION ALL
    SELECT invoice_no, dealer_id, invoice_amount, invoice_date, payment_due_date, payment_date,
           NULL, CAST(0 AS DECIMAL(13, 2))
    FROM billing_data WHERE dealer_id IS NULL
),
status AS (
    SELECT *, CASE WHEN change > 0 THEN 'U' WHEN change < 0 THEN 'D' ELSE 'A' END AS dealer_change_status
    FROM moves
)
SELECT invoice_no, dealer_id, invoice_date, invoice_amount, change AS billing_change_previous_month FROM status
