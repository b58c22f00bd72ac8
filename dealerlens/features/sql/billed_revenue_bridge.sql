-- Every dealer in every month with its bill, compared with the month before.
WITH invoices AS (
    SELECT *
    FROM billing_data
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY payment_date NULLS LAST) = 1
), bills AS (
    SELECT dealer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(coalesce(invoice_amount, 0)) AS bill
    FROM invoices
    WHERE dealer_id IS NOT NULL AND invoice_date < date_trunc('month', DATE '${as_of}')
    GROUP BY ALL
), dealers AS (
    SELECT b.dealer_id, min(r.id) AS realm_id, min(b.month) AS first_month
    FROM bills b
    LEFT JOIN dealer_master d ON d.dealer_id = b.dealer_id
    LEFT JOIN realm_type r ON r.name = d.realm_name
    GROUP BY b.dealer_id
), realms AS (
    SELECT realm_id, min(first_month) AS first_month FROM dealers GROUP BY realm_id
), grid AS (
    SELECT realm_id, CAST(unnest(generate_series(
        CAST(first_month AS TIMESTAMP), date_trunc('month', DATE '${as_of}') - INTERVAL 1 MONTH, INTERVAL 1 MONTH
    )) AS DATE) AS month
    FROM realms
), compared AS (
    SELECT g.realm_id, g.month, d.first_month, p.bill AS before, b.bill AS now
    FROM grid g
    JOIN dealers d ON d.realm_id IS NOT DISTINCT FROM g.realm_id
    LEFT JOIN bills b ON b.dealer_id = d.dealer_id AND b.month = g.month
    LEFT JOIN bills p ON p.dealer_id = d.dealer_id AND p.month = g.month - INTERVAL 1 MONTH
)
SELECT realm_id, month,
       CAST(coalesce(sum(before), 0) AS DECIMAL(22, 2)) AS opening,
       CAST(coalesce(sum(now) FILTER (month = first_month), 0) AS DECIMAL(22, 2)) AS new_amount,
       CAST(coalesce(sum(now) FILTER (before IS NULL AND month > first_month), 0) AS DECIMAL(22, 2)) AS returned_amount,
       CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS DECIMAL(22, 2)) AS raised_amount,
       CAST(coalesce(sum(now - before) FILTER (now < before), 0) AS DECIMAL(22, 2)) AS lowered_amount,
       CAST(coalesce(sum(-before) FILTER (now IS NULL), 0) AS DECIMAL(22, 2)) AS lost_amount,
       CAST(coalesce(sum(now), 0) AS DECIMAL(22, 2)) AS closing
FROM compared
GROUP BY realm_id, month
