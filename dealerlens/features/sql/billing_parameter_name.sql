-- Per invoice: its dealer's realm and the realm's billing parameter name.
SELECT invoice_no, dealer_id, realm_id,
       CASE realm_id WHEN 1 THEN 'last30_billing_500' WHEN 2 THEN 'last30_billing_350'
                     WHEN 3 THEN 'last30_billing_270' WHEN 4 THEN 'last30_billing_325' ELSE 'NaN' END AS parameter_name
FROM (SELECT b.invoice_no, b.dealer_id, r.id AS realm_id
      FROM billing_data b
      LEFT JOIN dealer_master d ON b.dealer_id = d.dealer_id
      LEFT JOIN realm_type r ON d.realm_name = r.name)
