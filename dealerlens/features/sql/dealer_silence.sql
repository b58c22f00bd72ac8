-- Active days in order, each with the gap to the next one.
WITH days AS (
    SELECT dealer_id, create_date AS day FROM ads_data
    UNION SELECT dealer_id, date FROM dealer_activity
    UNION SELECT dealer_id, CAST(payment_date AS DATE) FROM billing_data
    UNION SELECT dealer_id, co_op_date FROM co_op_data
), gaps AS (
    SELECT dealer_id, day, lead(day) OVER (PARTITION BY dealer_id ORDER BY day) - day AS gap,
           DATE '${as_of}' - max(day) OVER (PARTITION BY dealer_id) AS silent_days
    FROM days
    WHERE day < DATE '${as_of}'
)
SELECT m.dealer_id, count(g.day) AS active_days, max(g.day) AS last_active_day, CAST(max(g.silent_days) AS INT) AS silent_days,
       avg(CASE WHEN g.gap >= g.silent_days THEN 1.0 WHEN g.gap IS NOT NULL THEN 0.0 END) AS as_long_before
FROM dealer_master m
LEFT JOIN gaps g ON g.dealer_id = m.dealer_id
GROUP BY m.dealer_id
