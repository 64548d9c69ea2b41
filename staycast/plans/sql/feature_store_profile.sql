SELECT feature, avg(value) FILTER (label = 0) AS mean_stayed, avg(value) FILTER (label = 1) AS mean_churned,
    CASE WHEN min(value) < max(value) AND min(label) < max(label) THEN corr(value, label) END AS label_correlation
FROM $fitted_cells
GROUP BY feature
