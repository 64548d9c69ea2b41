-- The probability and risk tier of every row of `inputs` under every saved model.
WITH RECURSIVE
cells AS MATERIALIZED $saved_cells,
nodes AS MATERIALIZED (
    SELECT tree_id, model_name, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM saved_trees
),
visits AS (
    SELECT row_key, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS node_no FROM inputs
    UNION ALL
    SELECT row_key, tree_id, CASE WHEN value <= threshold THEN left_child ELSE right_child END
    FROM visits JOIN nodes USING (tree_id, node_no) JOIN cells USING (row_key, feature)
),
scored AS (
    SELECT row_key, model_name,
        CASE model_family WHEN 'forest' THEN sum(leaf_value ORDER BY tree_id) / count(leaf_value)
            ELSE 1 / (1 + exp(-intercept - sum(leaf_value ORDER BY tree_id)))
        END AS probability
    FROM visits JOIN nodes USING (tree_id, node_no) JOIN saved_models USING (model_name)
    GROUP BY row_key, model_name, model_family, intercept
    UNION ALL
    SELECT row_key, 'Logistic_Regression', probability FROM $linear_scores
)
SELECT * FROM $with_risk_tier
