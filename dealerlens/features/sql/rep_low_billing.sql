-- Per (rep, manager) pair of the assignment table: distinct dealers assigned, dealers with a
-- standing bill, dealers whose standing bill is below their realm's threshold, and the sum
-- of those standing bills.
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
    SELECT dealer_id, invoice_amount, pos,
           CASE WHEN pos = 1 THEN 0 ELSE COALESCE(invoice_amount - prev_amount, 0) END AS change
    FROM ordered
),
standing AS (
    SELECT dealer_id, invoice_amount AS standing_amount
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dealer_id ORDER BY pos DESC) AS back
          FROM moves WHERE change >= 0)
    WHERE back = 1
),
realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
),
status AS (
    SELECT s.dealer_id, s.standing_amount,
           COALESCE(s.standing_amount < CASE r.realm_id WHEN 1 THEN 500 WHEN 2 THEN 350
                                                        WHEN 3 THEN 270 WHEN 4 THEN 325 END,
                    FALSE) AS low_billed
    FROM standing s LEFT JOIN realm r ON s.dealer_id = r.dealer_id
),
assigned AS (
    SELECT DISTINCT rep_id, manager_id, dealer_id
    FROM dealer_rep_manager_mapping
    WHERE dealer_id IS NOT NULL
),
per_pair AS (
    SELECT a.rep_id, a.manager_id,
           COUNT(*) AS dealers,
           COUNT(st.standing_amount) AS billed_dealers,
           COUNT(*) FILTER (WHERE st.low_billed) AS low_billed_dealers,
           CAST(COALESCE(SUM(st.standing_amount) FILTER (WHERE st.low_billed), 0) AS DECIMAL(18, 2))
               AS low_billed_amount
    FROM assigned a LEFT JOIN status st ON a.dealer_id = st.dealer_id
    GROUP BY a.rep_id, a.manager_id
)
SELECT p.rep_id, r.rep_name, p.manager_id, m.manager_name,
       p.dealers, p.billed_dealers, p.low_billed_dealers, p.low_billed_amount
FROM per_pair p
LEFT JOIN rep_master r ON p.rep_id = r.rep_id
LEFT JOIN manager_master m ON p.manager_id = m.manager_id
