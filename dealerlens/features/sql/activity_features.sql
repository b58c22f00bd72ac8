-- Per activity record: a realm 1 dealer's visits after T3 and time spent between T3 and T2.
WITH realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
),
rows AS (
    SELECT a.*, r.realm_id,
           COALESCE(a.dealer_id IS NOT NULL AND r.realm_id = 1
                    AND a.date > CAST(DATE '${as_of}' - INTERVAL 3 MONTH AS DATE), FALSE) AS recent,
           COALESCE(a.dealer_id IS NOT NULL AND r.realm_id = 1
                    AND a.date > CAST(DATE '${as_of}' - INTERVAL 3 MONTH AS DATE)
                    AND a.date < CAST(DATE '${as_of}' - INTERVAL 2 MONTH AS DATE), FALSE) AS band
    FROM dealer_activity a LEFT JOIN realm r ON a.dealer_id = r.dealer_id
),
totals AS (
    SELECT dealer_id,
           CAST(COALESCE(SUM(total_visits) FILTER (WHERE recent), 0) AS BIGINT) AS visits,
           CAST(COALESCE(SUM(total_time_spend) FILTER (WHERE band), 0) AS BIGINT) AS spent
    FROM rows WHERE recent GROUP BY dealer_id
)
SELECT r.id, r.dealer_id, r.total_time_spend, r.total_visits, r.date, r.realm_id,
       CASE WHEN r.recent THEN t.visits ELSE 0 END AS total_days_visit_last3mon,
       CASE WHEN r.band THEN t.spent ELSE 0 END AS avg_TimeSpent_60_90
FROM rows r LEFT JOIN totals t ON r.dealer_id = t.dealer_id
