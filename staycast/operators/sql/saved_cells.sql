-- The features of `inputs` under the saved preprocessor.
WITH preprocessor AS (FROM saved_features)
SELECT * FROM $encoded_cells
