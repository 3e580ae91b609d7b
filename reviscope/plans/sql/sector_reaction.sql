-- Abnormal-return statistics per sector at horizon 1.
SELECT sector, avg(abnormal_return::DOUBLE) AS avg_abnormal,
       median(abnormal_return::DOUBLE) AS median,
       stddev_samp(abnormal_return::DOUBLE) AS std,
       count(abnormal_return) AS n
FROM {full_dataset}
WHERE window_days = 1 AND sector IS NOT NULL
GROUP BY sector
