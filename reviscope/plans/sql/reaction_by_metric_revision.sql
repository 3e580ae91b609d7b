-- Mean abnormal return per metric type, revision type and horizon.
SELECT metric_type, revision_type, window_days, avg(abnormal_return::DOUBLE) AS avg_abnormal,
       count(abnormal_return) AS n, count(DISTINCT metric_id) AS metrics
FROM {full_dataset}
WHERE metric_type IS NOT NULL AND revision_type IS NOT NULL AND window_days IS NOT NULL
GROUP BY 1, 2, 3
