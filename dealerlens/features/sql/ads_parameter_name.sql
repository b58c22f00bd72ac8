-- Per ad: its dealer's realm and the realm's ad parameter name.
SELECT a.ad_id, a.dealer_id, r.id AS realm_id,
       CASE r.id WHEN 1 THEN 'tot_posted_ad_pic_last3mon_per'
                 WHEN 2 THEN 'tot_posted_ad_5pic_last3mon_per'
                 WHEN 3 THEN 'tot_posted_ad_5pic_last3mon_per'
                 ELSE 'NaN' END AS parameter_name
FROM ads_data a
LEFT JOIN dealer_master d ON a.dealer_id = d.dealer_id
LEFT JOIN realm_type r ON d.realm_name = r.name
