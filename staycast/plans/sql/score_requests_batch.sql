-- The texts round half up from the shortest decimal spelling of the percentage.
SELECT request_id, model_name, probability, risk_tier, 1 - probability AS retention_score,
    (100 * probability)::VARCHAR::DECIMAL(18, 1) || '%' AS probability_text,
    (100 * (1 - probability))::VARCHAR::DECIMAL(18, 1) || '%' AS retention_text
FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN $score_request_stream USING (request_id)
