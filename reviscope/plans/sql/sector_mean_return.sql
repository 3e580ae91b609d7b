-- Mean abnormal return per sector at horizon 1, with its sign.
SELECT sector, avg(abnormal_return::DOUBLE) AS mean_abnormal,
       coalesce(avg(abnormal_return::DOUBLE) >= 0, false) AS non_negative
FROM {full_dataset}
WHERE window_days = 1 AND sector IS NOT NULL
GROUP BY sector
