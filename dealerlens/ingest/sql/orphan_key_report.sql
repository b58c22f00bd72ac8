-- Child key values with no parent row, per checked foreign key, with the child rows holding each.
WITH refs AS (
    SELECT 'ads_data' AS child_table, 'dealer_id' AS child_column, CAST(dealer_id AS BIGINT) AS key_value
    FROM ads_data
    UNION ALL SELECT 'dealer_activity', 'dealer_id', dealer_id FROM dealer_activity
    UNION ALL SELECT 'billing_data', 'dealer_id', dealer_id FROM billing_data
    UNION ALL SELECT 'omniture_data', 'dealer_id', dealer_id FROM omniture_data
    UNION ALL SELECT 'co_op_data', 'dealer_id', dealer_id FROM co_op_data
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'dealer_id', dealer_id FROM dealer_rep_manager_mapping
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'rep_id', rep_id FROM dealer_rep_manager_mapping
    UNION ALL SELECT 'dealer_rep_manager_mapping', 'manager_id', manager_id FROM dealer_rep_manager_mapping
)
SELECT child_table, child_column, key_value, COUNT(*) AS rows
FROM refs
WHERE key_value IS NOT NULL
  AND NOT (child_column = 'dealer_id' AND key_value IN (SELECT dealer_id FROM dealer_master))
  AND NOT (child_column = 'rep_id' AND key_value IN (SELECT rep_id FROM rep_master))
  AND NOT (child_column = 'manager_id' AND key_value IN (SELECT manager_id FROM manager_master))
GROUP BY child_table, child_column, key_value
