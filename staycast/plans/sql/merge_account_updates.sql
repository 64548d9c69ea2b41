SELECT * EXCLUDE (update_id, changed_at)
        REPLACE (CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges),
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN customer_id IN (SELECT customer_id FROM accounts) THEN 'updated'
        ELSE 'inserted'
    END AS change_kind,
    update_id
FROM (FROM accounts UNION ALL BY NAME FROM account_updates)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
