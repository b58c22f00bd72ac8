-- Dealers with realm and category names resolved to lookup ids by exact name equality.
SELECT d.dealer_id, d.dealer_name, r.id AS realm_id, c.id AS category_id
FROM dealer_master d
LEFT JOIN realm_type r ON d.realm_name = r.name
LEFT JOIN category c ON d.category_name = c.name
