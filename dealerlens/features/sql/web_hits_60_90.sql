-- Web hits dated strictly between T3 and T2 on pages of realm 2 dealers, by report date.
SELECT o.hit_id, o.dealer_id, o.hit_date, o.create_date, o.date, o.page_url, r.id AS realm_id
FROM omniture_data o
JOIN dealer_master d ON o.dealer_id = d.dealer_id
JOIN realm_type r ON d.realm_name = r.name
WHERE r.id = 2
  AND o.hit_date > CAST(DATE '${as_of}' - INTERVAL 3 MONTH AS DATE)
  AND o.hit_date < CAST(DATE '${as_of}' - INTERVAL 2 MONTH AS DATE)
ORDER BY o.date ASC NULLS LAST, o.hit_id
