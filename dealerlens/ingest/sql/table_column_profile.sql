-- Per table and column: type, rows, non-NULL values, and rows with no NULL at all.
SELECT 'realm_type' AS table_name, 'id' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("id") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "name" IS NOT NULL) AS complete_rows
FROM realm_type
UNION ALL
SELECT 'realm_type' AS table_name, 'name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("name") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "name" IS NOT NULL) AS complete_rows
FROM realm_type
UNION ALL
SELECT 'category' AS table_name, 'id' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("id") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "name" IS NOT NULL) AS complete_rows
FROM category
UNION ALL
SELECT 'category' AS table_name, 'name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("name") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "name" IS NOT NULL) AS complete_rows
FROM category
UNION ALL
SELECT 'manager_master' AS table_name, 'manager_id' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("manager_id") AS non_null, COUNT(*) FILTER (WHERE "manager_id" IS NOT NULL AND "manager_name" IS NOT NULL) AS complete_rows
FROM manager_master
UNION ALL
SELECT 'manager_master' AS table_name, 'manager_name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("manager_name") AS non_null, COUNT(*) FILTER (WHERE "manager_id" IS NOT NULL AND "manager_name" IS NOT NULL) AS complete_rows
FROM manager_master
UNION ALL
SELECT 'dealer_master' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "dealer_name" IS NOT NULL AND "realm_name" IS NOT NULL AND "category_name" IS NOT NULL) AS complete_rows
FROM dealer_master
UNION ALL
SELECT 'dealer_master' AS table_name, 'dealer_name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_name") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "dealer_name" IS NOT NULL AND "realm_name" IS NOT NULL AND "category_name" IS NOT NULL) AS complete_rows
FROM dealer_master
UNION ALL
SELECT 'dealer_master' AS table_name, 'realm_name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("realm_name") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "dealer_name" IS NOT NULL AND "realm_name" IS NOT NULL AND "category_name" IS NOT NULL) AS complete_rows
FROM dealer_master
UNION ALL
SELECT 'dealer_master' AS table_name, 'category_name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("category_name") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "dealer_name" IS NOT NULL AND "realm_name" IS NOT NULL AND "category_name" IS NOT NULL) AS complete_rows
FROM dealer_master
UNION ALL
SELECT 'rep_master' AS table_name, 'rep_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("rep_id") AS non_null, COUNT(*) FILTER (WHERE "rep_id" IS NOT NULL AND "rep_name" IS NOT NULL) AS complete_rows
FROM rep_master
UNION ALL
SELECT 'rep_master' AS table_name, 'rep_name' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("rep_name") AS non_null, COUNT(*) FILTER (WHERE "rep_id" IS NOT NULL AND "rep_name" IS NOT NULL) AS complete_rows
FROM rep_master
UNION ALL
SELECT 'dealer_rep_manager_mapping' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "rep_id" IS NOT NULL AND "manager_id" IS NOT NULL) AS complete_rows
FROM dealer_rep_manager_mapping
UNION ALL
SELECT 'dealer_rep_manager_mapping' AS table_name, 'rep_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("rep_id") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "rep_id" IS NOT NULL AND "manager_id" IS NOT NULL) AS complete_rows
FROM dealer_rep_manager_mapping
UNION ALL
SELECT 'dealer_rep_manager_mapping' AS table_name, 'manager_id' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("manager_id") AS non_null, COUNT(*) FILTER (WHERE "dealer_id" IS NOT NULL AND "rep_id" IS NOT NULL AND "manager_id" IS NOT NULL) AS complete_rows
FROM dealer_rep_manager_mapping
UNION ALL
SELECT 'ads_data' AS table_name, 'ad_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("ad_id") AS non_null, COUNT(*) FILTER (WHERE "ad_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "photo_count" IS NOT NULL AND "create_date" IS NOT NULL) AS complete_rows
FROM ads_data
UNION ALL
SELECT 'ads_data' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "ad_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "photo_count" IS NOT NULL AND "create_date" IS NOT NULL) AS complete_rows
FROM ads_data
UNION ALL
SELECT 'ads_data' AS table_name, 'photo_count' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("photo_count") AS non_null, COUNT(*) FILTER (WHERE "ad_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "photo_count" IS NOT NULL AND "create_date" IS NOT NULL) AS complete_rows
FROM ads_data
UNION ALL
SELECT 'ads_data' AS table_name, 'create_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("create_date") AS non_null, COUNT(*) FILTER (WHERE "ad_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "photo_count" IS NOT NULL AND "create_date" IS NOT NULL) AS complete_rows
FROM ads_data
UNION ALL
SELECT 'dealer_activity' AS table_name, 'id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("id") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "total_time_spend" IS NOT NULL AND "total_visits" IS NOT NULL AND "date" IS NOT NULL) AS complete_rows
FROM dealer_activity
UNION ALL
SELECT 'dealer_activity' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "total_time_spend" IS NOT NULL AND "total_visits" IS NOT NULL AND "date" IS NOT NULL) AS complete_rows
FROM dealer_activity
UNION ALL
SELECT 'dealer_activity' AS table_name, 'total_time_spend' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("total_time_spend") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "total_time_spend" IS NOT NULL AND "total_visits" IS NOT NULL AND "date" IS NOT NULL) AS complete_rows
FROM dealer_activity
UNION ALL
SELECT 'dealer_activity' AS table_name, 'total_visits' AS column_name, 'int' AS data_type,
       COUNT(*) AS rows, COUNT("total_visits") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "total_time_spend" IS NOT NULL AND "total_visits" IS NOT NULL AND "date" IS NOT NULL) AS complete_rows
FROM dealer_activity
UNION ALL
SELECT 'dealer_activity' AS table_name, 'date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("date") AS non_null, COUNT(*) FILTER (WHERE "id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "total_time_spend" IS NOT NULL AND "total_visits" IS NOT NULL AND "date" IS NOT NULL) AS complete_rows
FROM dealer_activity
UNION ALL
SELECT 'billing_data' AS table_name, 'invoice_no' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("invoice_no") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'billing_data' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'billing_data' AS table_name, 'invoice_amount' AS column_name, 'decimal(12,2)' AS data_type,
       COUNT(*) AS rows, COUNT("invoice_amount") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'billing_data' AS table_name, 'invoice_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("invoice_date") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'billing_data' AS table_name, 'payment_due_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("payment_due_date") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'billing_data' AS table_name, 'payment_date' AS column_name, 'timestamp' AS data_type,
       COUNT(*) AS rows, COUNT("payment_date") AS non_null, COUNT(*) FILTER (WHERE "invoice_no" IS NOT NULL AND "dealer_id" IS NOT NULL AND "invoice_amount" IS NOT NULL AND "invoice_date" IS NOT NULL AND "payment_due_date" IS NOT NULL AND "payment_date" IS NOT NULL) AS complete_rows
FROM billing_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'hit_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("hit_id") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'hit_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("hit_date") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'create_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("create_date") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("date") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'omniture_data' AS table_name, 'page_url' AS column_name, 'string' AS data_type,
       COUNT(*) AS rows, COUNT("page_url") AS non_null, COUNT(*) FILTER (WHERE "hit_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "hit_date" IS NOT NULL AND "create_date" IS NOT NULL AND "date" IS NOT NULL AND "page_url" IS NOT NULL) AS complete_rows
FROM omniture_data
UNION ALL
SELECT 'co_op_data' AS table_name, 'co_op_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("co_op_id") AS non_null, COUNT(*) FILTER (WHERE "co_op_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "co_op_date" IS NOT NULL AND "co_op_amount" IS NOT NULL) AS complete_rows
FROM co_op_data
UNION ALL
SELECT 'co_op_data' AS table_name, 'dealer_id' AS column_name, 'bigint' AS data_type,
       COUNT(*) AS rows, COUNT("dealer_id") AS non_null, COUNT(*) FILTER (WHERE "co_op_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "co_op_date" IS NOT NULL AND "co_op_amount" IS NOT NULL) AS complete_rows
FROM co_op_data
UNION ALL
SELECT 'co_op_data' AS table_name, 'co_op_date' AS column_name, 'date' AS data_type,
       COUNT(*) AS rows, COUNT("co_op_date") AS non_null, COUNT(*) FILTER (WHERE "co_op_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "co_op_date" IS NOT NULL AND "co_op_amount" IS NOT NULL) AS complete_rows
FROM co_op_data
UNION ALL
SELECT 'co_op_data' AS table_name, 'co_op_amount' AS column_name, 'decimal(12,2)' AS data_type,
       COUNT(*) AS rows, COUNT("co_op_amount") AS non_null, COUNT(*) FILTER (WHERE "co_op_id" IS NOT NULL AND "dealer_id" IS NOT NULL AND "co_op_date" IS NOT NULL AND "co_op_amount" IS NOT NULL) AS complete_rows
FROM co_op_data
