-- `scored` with the risk tier of each probability.
SELECT *,
    CASE WHEN probability >= 0.7 THEN 'HIGH RISK'
        WHEN probability >= 0.4 THEN 'MEDIUM RISK'
        ELSE 'LOW RISK'
    END AS risk_tier
FROM scored
