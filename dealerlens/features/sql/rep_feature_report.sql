-- Every row of the feature table under the rep and manager of its dealer.
SELECT a.manager_id, a.rep_id, f.realm_id, f.parameter_name, f.event_date,
       count(*) AS dealers, sum(f.value) AS total_value, avg(f.value) AS mean_value
FROM (${dealer_feature_table}) f
LEFT JOIN (${dealer_rep_assignment}) a ON a.dealer_id = f.dealer_id
GROUP BY ALL
