-- Distinct display rows, rounded half to even afterwards.
WITH d AS (SELECT DISTINCT ticker, sector, announcement_date, metric_type, revision_type,
                  pct_change, abnormal_return, window_days FROM {full_dataset})
SELECT ticker, sector, announcement_date, metric_type, revision_type,
       round_even(pct_change, 4)::DOUBLE AS pct_change,
       round_even(abnormal_return, 4)::DOUBLE AS abnormal_return, window_days
FROM d
