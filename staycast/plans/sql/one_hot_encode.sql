WITH inputs AS $account_inputs
SELECT row_key AS customer_id, source_column, category,
    dense_rank() OVER (ORDER BY input_no, category)::INT - 1 AS indicator_no
FROM $category_cells
