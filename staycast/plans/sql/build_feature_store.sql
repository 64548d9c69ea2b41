SELECT customer_id, label, list(value ORDER BY feature_no) AS features FROM $fitted_cells GROUP BY ALL
