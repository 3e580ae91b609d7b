-- Box statistics of abnormal returns per horizon.
WITH f AS (SELECT window_days, abnormal_return::DOUBLE AS x FROM {full_dataset}
           WHERE window_days IS NOT NULL),
q AS (SELECT window_days, count(x) AS n, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM f GROUP BY window_days),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT fe.window_days, fe.n, fe.q1, fe.median, fe.q3,
       min(f.x) FILTER (WHERE f.x >= fe.lo) AS lower_whisker,
       max(f.x) FILTER (WHERE f.x <= fe.hi) AS upper_whisker,
       count(f.x) FILTER (WHERE f.x < fe.lo OR f.x > fe.hi) AS outliers
FROM fe JOIN f ON f.window_days = fe.window_days
GROUP BY fe.window_days, fe.n, fe.q1, fe.median, fe.q3
