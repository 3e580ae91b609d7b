-- Abnormal-return statistics per sector and horizon.
SELECT sector, window_days, avg(abnormal_return::DOUBLE) AS avg_abnormal,
       median(abnormal_return::DOUBLE) AS median,
       stddev_samp(abnormal_return::DOUBLE) AS std,
       count(abnormal_return) AS n
FROM {full_dataset}
WHERE window_days IS NOT NULL AND sector IS NOT NULL
GROUP BY sector, window_days
