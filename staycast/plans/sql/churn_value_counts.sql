SELECT * FROM $category_value_counts WHERE column_name = 'churn'
