-- The value of every feature of `preprocessor` for every row of `inputs`.
WITH total_fill AS (SELECT fill_value AS fill FROM preprocessor WHERE source_column = 'total_charges')
SELECT row_key, feature, feature_no, source_column, (coalesce(value, fill_value) - center) / spread AS value
FROM $numeric_cells JOIN preprocessor USING (source_column)
UNION ALL
SELECT row_key, feature, feature_no, source_column, (cell.category = preprocessor.category)::DOUBLE
FROM $category_cells cell JOIN preprocessor USING (source_column)
