-- Per invoice: whole days paid beyond 30 days after midnight of the due date, and labels.
WITH rows AS (
    SELECT b.invoice_no, b.dealer_id, r.id AS realm_id,
           CAST(FLOOR((epoch(b.payment_date) - epoch(CAST(b.payment_due_date AS TIMESTAMP))) / 86400.0)
                AS BIGINT) - 30 AS payment_time
    FROM billing_data b
    LEFT JOIN dealer_master d ON b.dealer_id = d.dealer_id
    LEFT JOIN realm_type r ON d.realm_name = r.name
)
SELECT invoice_no, dealer_id, realm_id, payment_time,
       CASE WHEN payment_time > 0 THEN printf('%.1f', CAST(payment_time AS DOUBLE)) ELSE 'on time' END
           AS on_time_payments,
       CASE realm_id WHEN 1 THEN 'on_time_payments_1' WHEN 3 THEN 'on_time_payments_2'
                     WHEN 4 THEN 'on_time_payments_3' ELSE 'NaN' END AS parameter_name
FROM rows
