-- Dealers whose realm or category name equals no lookup name; a NULL name is a miss.
SELECT dealer_id, realm_name, category_name,
       NOT EXISTS (SELECT 1 FROM realm_type r WHERE r.name = d.realm_name) AS realm_missing,
       NOT EXISTS (SELECT 1 FROM category c WHERE c.name = d.category_name) AS category_missing
FROM dealer_master d
WHERE NOT EXISTS (SELECT 1 FROM realm_type r WHERE r.name = d.realm_name)
   OR NOT EXISTS (SELECT 1 FROM category c WHERE c.name = d.category_name)
