-- Cohorts and months as a grid, joined to the months in which dealers were billed.
WITH active AS (
    SELECT DISTINCT dealer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
    FROM billing_data
    WHERE dealer_id IS NOT NULL AND invoice_date < date_trunc('month', DATE '${as_of}')
), dealers AS (
    SELECT a.dealer_id, min(r.id) AS realm_id, min(a.month) AS cohort_month
    FROM active a
    LEFT JOIN dealer_master d ON d.dealer_id = a.dealer_id
    LEFT JOIN realm_type r ON r.name = d.realm_name
    GROUP BY a.dealer_id
), cohorts AS (
    SELECT realm_id, cohort_month, count(*) AS dealers FROM dealers GROUP BY ALL
), grid AS (
    SELECT *, CAST(unnest(generate_series(
        CAST(cohort_month AS TIMESTAMP), date_trunc('month', DATE '${as_of}') - INTERVAL 1 MONTH, INTERVAL 1 MONTH
    )) AS DATE) AS month
    FROM cohorts
), billed AS (
    SELECT realm_id, cohort_month, month, count(*) AS n FROM active JOIN dealers USING (dealer_id) GROUP BY ALL
)
SELECT g.realm_id, g.cohort_month, g.month, date_diff('month', g.cohort_month, g.month) AS months_since,
       g.dealers, coalesce(b.n, 0) AS active_dealers, coalesce(b.n, 0) / g.dealers AS retention
FROM grid g
LEFT JOIN billed b ON b.realm_id IS NOT DISTINCT FROM g.realm_id AND b.cohort_month = g.cohort_month AND b.month = g.month
