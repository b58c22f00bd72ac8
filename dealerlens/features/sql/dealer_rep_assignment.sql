-- The latest assignment on or before the reporting date, found by ranking each dealer's history.
SELECT d.dealer_id, h.assigned_on, h.rep_id, r.rep_name, h.manager_id, m.manager_name
FROM dealer_master d
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY dealer_id ORDER BY assigned_on DESC, assignment_id DESC) AS place
    FROM rep_assignment_history
    WHERE assigned_on <= DATE '${as_of}'
) h ON h.dealer_id = d.dealer_id AND h.place = 1
LEFT JOIN rep_master r ON r.rep_id = h.rep_id
LEFT JOIN manager_master m ON m.manager_id = h.manager_id
