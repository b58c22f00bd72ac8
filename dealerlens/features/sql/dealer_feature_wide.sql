-- The feature table for one reporting date pivoted: one row per dealer, a column per parameter.
SELECT dealer_id, realm_id, event_date,
       MAX(value) FILTER (WHERE parameter_name = 'tot_posted_ad_pic_last3mon_per') AS tot_posted_ad_pic_last3mon_per,
       MAX(value) FILTER (WHERE parameter_name = 'last30_billing_500') AS last30_billing_500,
       MAX(value) FILTER (WHERE parameter_name = 'on_time_payments_1') AS on_time_payments_1,
       MAX(value) FILTER (WHERE parameter_name = 'tot_posted_ad_5pic_last3mon_per') AS tot_posted_ad_5pic_last3mon_per,
       MAX(value) FILTER (WHERE parameter_name = 'last30_billing_350') AS last30_billing_350,
       MAX(value) FILTER (WHERE parameter_name = 'last30_billing_270') AS last30_billing_270,
       MAX(value) FILTER (WHERE parameter_name = 'on_time_payments_2') AS on_time_payments_2,
       MAX(value) FILTER (WHERE parameter_name = 'last30_billing_325') AS last30_billing_325,
       MAX(value) FILTER (WHERE parameter_name = 'on_time_payments_3') AS on_time_payments_3,
       MAX(value) FILTER (WHERE parameter_name = 'total_days_visit_last3mon') AS total_days_visit_last3mon,
       MAX(value) FILTER (WHERE parameter_name = 'avg_TimeSpent_60_90') AS avg_TimeSpent_60_90,
       MAX(value) FILTER (WHERE parameter_name = 'clicks_dealer_website_60_90') AS clicks_dealer_website_60_90
FROM (${dealer_feature_table}) AS long_rows
GROUP BY dealer_id, realm_id, event_date
