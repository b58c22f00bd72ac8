-- Per ad: the three realm photo means, NULL photo counts shown as 0, and the ad label.
WITH realm AS (
    SELECT d.dealer_id, r.id AS realm_id
    FROM dealer_master d JOIN realm_type r ON d.realm_name = r.name
),
ads AS (
    SELECT a.*, r.realm_id,
           a.dealer_id IS NOT NULL
           AND COALESCE(a.create_date > CAST(DATE '${as_of}' - INTERVAL 3 MONTH AS DATE), FALSE) AS recent
    FROM ads_data a LEFT JOIN realm r ON a.dealer_id = r.dealer_id
),
flags AS (
    SELECT *,
           recent AND COALESCE(realm_id = 1, FALSE) AS ok_cycle,
           recent AND COALESCE(realm_id = 3 AND photo_count > 5, FALSE) AS ok_truck,
           recent AND COALESCE(realm_id = 2 AND photo_count > 5, FALSE) AS ok_rv
    FROM ads
),
means AS (
    SELECT dealer_id,
           CAST(COALESCE(SUM(photo_count) FILTER (WHERE ok_cycle), 0) AS DOUBLE)
               / NULLIF(COUNT(*) FILTER (WHERE ok_cycle), 0) AS cycle,
           CAST(COALESCE(SUM(photo_count) FILTER (WHERE ok_truck), 0) AS DOUBLE)
               / NULLIF(COUNT(*) FILTER (WHERE ok_truck), 0) AS truck,
           CAST(COALESCE(SUM(photo_count) FILTER (WHERE ok_rv), 0) AS DOUBLE)
               / NULLIF(COUNT(*) FILTER (WHERE ok_rv), 0) AS rv
    FROM flags WHERE dealer_id IS NOT NULL GROUP BY dealer_id
)
SELECT f.dealer_id, f.ad_id, f.realm_id, COALESCE(f.photo_count, 0) AS photo_count, f.create_date,
       CASE WHEN f.ok_cycle THEN m.cycle ELSE 0.0 END AS cycle_tot_posted_ad_pic_last,
       CASE WHEN f.ok_truck THEN m.truck ELSE 0.0 END AS truck_tot_posted_ad_pic_last,
       CASE WHEN f.ok_rv THEN m.rv ELSE 0.0 END AS rv_tot_posted_ad_pic_last,
       CASE f.realm_id WHEN 1 THEN 'tot_posted_ad_pic_last3mon_per'
                       WHEN 2 THEN 'tot_posted_ad_5pic_last3mon_per'
                       WHEN 3 THEN 'tot_posted_ad_5pic_last3mon_per'
                       ELSE 'NaN' END AS parameter_name
FROM flags f LEFT JOIN means m ON f.dealer_id = m.dealer_id
