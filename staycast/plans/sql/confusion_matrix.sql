SELECT model_name, unnest(['No Churn', 'No Churn', 'Churn', 'Churn']) AS actual,
    unnest(['No Churn', 'Churn', 'No Churn', 'Churn']) AS predicted, unnest([tn, fp, fn, tp]) AS n_customers
FROM $pooled_quality
