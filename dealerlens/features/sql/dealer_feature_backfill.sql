-- The long dealer feature table for every month start from first to last, stacked.
WITH months AS (SELECT CAST(range AS DATE) AS as_of
                FROM range(DATE '${first}', DATE '${last}' + INTERVAL 1 DAY, INTERVAL 1 MONTH)),
cutoffs AS (
    SELECT as_of,
           CAST(as_of - INTERVAL 3 MONTH AS DATE) AS t3,
           CAST(as_of - INTERVAL 2 MONTH AS DATE) AS t2,
           CAST(last_day(as_of - INTERVAL 1 MONTH) AS DATE) AS event_date
    FROM months
),
realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
    WHERE r.id IN (1, 2, 3, 4)
),
ad_rows AS (
    SELECT c.event_date, a.dealer_id, r.realm_id, a.photo_count,
           COALESCE(a.create_date > c.t3 AND (r.realm_id = 1 OR a.photo_count > 5), FALSE) AS ok
    FROM ads_data a JOIN realm r ON a.dealer_id = r.dealer_id CROSS JOIN cutoffs c
    WHERE r.realm_id IN (1, 2, 3)
),
ad_params AS (
    SELECT dealer_id, realm_id, event_date,
           CASE realm_id WHEN 1 THEN 'tot_posted_ad_pic_last3mon_per'
                ELSE 'tot_posted_ad_5pic_last3mon_per' END AS parameter_name,
           CASE WHEN COUNT(*) FILTER (WHERE ok) = 0 THEN 0.0
                ELSE CAST(COALESCE(SUM(photo_count) FILTER (WHERE ok), 0) AS DOUBLE)
                     / COUNT(*) FILTER (WHERE ok) END AS value
    FROM ad_rows GROUP BY dealer_id, realm_id, event_date
),
activity_rows AS (
    SELECT c.event_date, a.dealer_id, r.realm_id, a.total_visits, a.total_time_spend,
           COALESCE(a.date > c.t3, FALSE) AS recent,
           COALESCE(a.date > c.t3 AND a.date < c.t2, FALSE) AS band
    FROM dealer_activity a JOIN realm r ON a.dealer_id = r.dealer_id CROSS JOIN cutoffs c
    WHERE r.realm_id = 1
),
activity_params AS (
    SELECT dealer_id, realm_id, event_date, 'total_days_visit_last3mon' AS parameter_name,
           CAST(COALESCE(SUM(total_visits) FILTER (WHERE recent), 0) AS DOUBLE) AS value
    FROM activity_rows GROUP BY dealer_id, realm_id, event_date
    UNION ALL
    SELECT dealer_id, realm_id, event_date, 'avg_TimeSpent_60_90',
           CAST(COALESCE(SUM(total_time_spend) FILTER (WHERE band), 0) AS DOUBLE)
    FROM activity_rows GROUP BY dealer_id, realm_id, event_date
),
ordered AS (
    SELECT *,
           ROW_NUMBER() OVER w AS pos,
           LAG(invoice_amount) OVER w AS prev_amount
    FROM billing_data
    WHERE dealer_id IS NOT NULL
    WINDOW w AS (PARTITION BY dealer_id
                 ORDER BY invoice_date ASC NULLS LAST, invoice_no ASC, payment_date ASC NULLS FIRST)
),
standing AS (
    SELECT dealer_id, invoice_amount
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dealer_id ORDER BY pos DESC) AS back
          FROM ordered
          WHERE pos = 1 OR COALESCE(invoice_amount - prev_amount, 0) >= 0)
    WHERE back = 1
),
punctual AS (
    SELECT dealer_id,
           COUNT(*) FILTER (WHERE payment_date IS NULL OR payment_due_date IS NULL
               OR FLOOR((epoch(payment_date) - epoch(CAST(payment_due_date AS TIMESTAMP))) / 86400.0) - 30 <= 0)
               AS on_time
    FROM billing_data WHERE dealer_id IS NOT NULL GROUP BY dealer_id
),
billing_params AS (
    SELECT s.dealer_id, r.realm_id, c.event_date,
           CASE r.realm_id WHEN 1 THEN 'last30_billing_500' WHEN 2 THEN 'last30_billing_350'
                WHEN 3 THEN 'last30_billing_270' ELSE 'last30_billing_325' END AS parameter_name,
           CASE WHEN s.invoice_amount < CASE r.realm_id WHEN 1 THEN 500 WHEN 2 THEN 350
                                                       WHEN 3 THEN 270 ELSE 325 END
                THEN 1.0 ELSE 0.0 END AS value
    FROM standing s JOIN realm r ON s.dealer_id = r.dealer_id CROSS JOIN cutoffs c
    UNION ALL
    SELECT p.dealer_id, r.realm_id, c.event_date,
           CASE r.realm_id WHEN 1 THEN 'on_time_payments_1' WHEN 3 THEN 'on_time_payments_2'
                ELSE 'on_time_payments_3' END,
           CAST(p.on_time AS DOUBLE)
    FROM punctual p JOIN realm r ON p.dealer_id = r.dealer_id CROSS JOIN cutoffs c
    WHERE r.realm_id IN (1, 3, 4)
),
web_params AS (
    SELECT o.dealer_id, r.realm_id, c.event_date, 'clicks_dealer_website_60_90' AS parameter_name,
           CAST(COUNT(*) FILTER (WHERE o.hit_date > c.t3 AND o.hit_date < c.t2) AS DOUBLE) AS value
    FROM omniture_data o JOIN realm r ON o.dealer_id = r.dealer_id CROSS JOIN cutoffs c
    WHERE r.realm_id = 2
    GROUP BY o.dealer_id, r.realm_id, c.event_date
)
SELECT CAST(dealer_id AS BIGINT) AS dealer_id, CAST(realm_id AS INTEGER) AS realm_id, event_date,
       parameter_name, CAST(value AS DOUBLE) AS value
FROM (SELECT * FROM ad_params UNION ALL SELECT * FROM activity_params
      UNION ALL SELECT * FROM billing_params UNION ALL SELECT * FROM web_params)
