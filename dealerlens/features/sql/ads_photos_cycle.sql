-- Per ad: the mean photos per qualifying ad of its realm 1 dealer, on qualifying ads only.
WITH realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
),
ads AS (
    SELECT a.ad_id, a.dealer_id, a.photo_count,
           COALESCE(a.dealer_id IS NOT NULL AND r.realm_id = 1
                    AND a.create_date > CAST(DATE '${as_of}' - INTERVAL 3 MONTH AS DATE), FALSE) AS ok
    FROM ads_data a LEFT JOIN realm r ON a.dealer_id = r.dealer_id
),
means AS (
    SELECT dealer_id, CAST(COALESCE(SUM(photo_count), 0) AS DOUBLE) / COUNT(*) AS mean
    FROM ads WHERE ok GROUP BY dealer_id
)
SELECT a.ad_id, a.dealer_id,
       CASE WHEN a.ok THEN m.mean ELSE 0.0 END AS cycle_tot_posted_ad_pic_last
FROM ads a LEFT JOIN means m ON a.ok AND a.dealer_id = m.dealer_id
