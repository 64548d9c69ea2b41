WITH inputs AS $request_inputs, total_fill AS (SELECT NULL::DOUBLE AS fill)
SELECT requested_at::DATE AS request_day, source_column, count(value) AS n_values, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, (avg(value) - center) / spread AS mean_shift
FROM inputs JOIN $numeric_cells USING (row_key) JOIN saved_features USING (source_column)
GROUP BY request_day, source_column, center, spread
