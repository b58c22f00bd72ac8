-- Per invoice: movement, standing bill, flags, reporting date and invoice calendar.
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
,
standing AS (
    SELECT dealer_id, invoice_no, invoice_date, invoice_amount
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dealer_id ORDER BY pos DESC) AS back
          FROM status WHERE dealer_id IS NOT NULL AND change >= 0)
    WHERE back = 1
),
realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
),
flagged AS (
    SELECT s.*, r.realm_id, st.invoice_amount AS last_month_billing_amount,
           CASE WHEN s.dealer_id IS NULL THEN NULL
                WHEN r.realm_id = 1 AND st.invoice_amount < 500 THEN 1 ELSE 0 END AS last30_billing_500,
           CASE WHEN s.dealer_id IS NULL THEN NULL
                WHEN r.realm_id = 2 AND st.invoice_amount < 350 THEN 1 ELSE 0 END AS last30_billing_350,
           CASE WHEN s.dealer_id IS NULL THEN NULL
                WHEN r.realm_id = 3 AND st.invoice_amount < 270 THEN 1 ELSE 0 END AS last30_billing_270,
           CASE WHEN s.dealer_id IS NULL THEN NULL
                WHEN r.realm_id = 4 AND st.invoice_amount < 325 THEN 1 ELSE 0 END AS last30_billing_325
    FROM status s
    LEFT JOIN realm r ON s.dealer_id = r.dealer_id
    LEFT JOIN standing st ON s.dealer_id = st.dealer_id
)
SELECT invoice_no, dealer_id, invoice_amount, payment_due_date, payment_date, realm_id,
       last30_billing_350, last30_billing_270, last30_billing_325,
       change AS billing_change_previous_month, dealer_change_status, last_month_billing_amount,
       last30_billing_500,
       CAST(last_day(DATE '${as_of}' - INTERVAL 1 MONTH) AS DATE) AS event_date,
       CAST(year(invoice_date) AS INTEGER) AS invoice_year,
       CAST(month(invoice_date) AS INTEGER) AS invoice_month
FROM flagged ORDER BY invoice_date ASC NULLS LAST, invoice_no
